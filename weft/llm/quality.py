"""Quality classifier: what a document's text says, combined with how good its site's documents are.

A logistic model scores each text by its form. Sites are then judged by hierarchical empirical Bayes: a host's rate
of good documents is drawn toward the rate of the whole corpus and a path's toward its host's, the more so the
fewer documents there are and the less such sites differ in the corpus. The site's rate, without the document itself on
either level, is the prior for the document.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.logistic import fit_logistic
from weft.llm.tables import text_hash, without_rows
from weft.operators.groups import attach_groups, stored
from weft.sources.files import read_table

# Labelled documents the text model is fitted on, at most; they are picked by a hash of their id.
TRAINING_ROWS = 10_000
# Bounds of the documents that a host or path needs before they weigh as much as the level above it.
LEAST_PRIOR, MOST_PRIOR = 10.0, 1e6
# Documents less likely than this to be good are rejected.
ACCEPTED_FROM = 0.5

_ODD_MARK = regex.compile(r"[^\w\s.,;:!?'\"()\-]|(?<=[!?])[!?]")


def text_features(text: str | None) -> list[float]:
    """Length, and shares of words that are upper-case, repeat the last one, are new, or carry odd marks."""
    words = (text or "").split()
    n = len(words) or 1
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))),
        sum(map(str.isupper, words)) / n,
        repeats / n,
        len(set(words)) / n,
        min(2.0, len(_ODD_MARK.findall(text or "")) / n),
        min(30.0, len(text or "") / n),
    ]


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def fit_text_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[float]:
    """Weights of :func:`text_features` and the intercept, from at most ``rows`` labelled documents."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = texts.select("quality", F.arrow_udf(_features, "array<double>")("text").alias("features")).toArrow()
    x = np.array(found["features"].to_pylist(), float).reshape(-1, len(text_features("")))
    return fit_logistic(x, np.array(found["quality"].to_pylist(), float)).tolist()


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def prior_documents(spread: float | None, groups: int, n: int) -> float:
    """How many documents the level above is worth to a site, estimated by moments.

    ``spread`` sums, over ``groups`` sites with ``n`` documents in all, the squared distance of a site's rate from that of the
    level above, times its documents, over the variance of one document. If sites don't differ, each adds about one; the more
    they do, the less the level above counts.
    """
    shared = ((spread or 0.0) - groups) / max(n - groups, 1)
    return min(MOST_PRIOR, max(LEAST_PRIOR, 1 / shared - 1)) if shared > 0 else MOST_PRIOR


def _spread(rate: Column, above: Column, n: Column) -> Column:
    return F.sum(n * (rate - above) ** 2 / F.greatest(above * (1 - above), F.lit(1e-6)))


def quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """One row per document: the evidence of its text, its site's prior, and whether it is accepted.

    ``host`` names the column of the site and ``path`` that of a part of it. A null host or path is a site like any
    other. Null and empty texts are scored by their features, all zero. Without labels every document is accepted.
    Repeated rows are scored alike. Columns: ``doc_id``, ``text_score`` (the text alone), ``site_rate`` (share of
    good documents expected of the site, without this one), ``score`` (both), ``accepted``, ``text_hash``.
    """
    weights = fit_text_model(docs, labels)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = np.array(weights)
        for texts in batches:
            x = np.array([text_features(t.as_py()) for t in texts]).reshape(len(texts), -1)
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -20, 20))), pa.float64())

    rows = docs.select(
        F.col("doc_id"),
        text_hash().alias("text_hash"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.arrow_udf(score, "double")("text").alias("text_score"),
    )
    rows = stored(rows, "quality-scores")
    paths = rows.groupBy("host", "path").agg(F.sum("text_score").alias("good"), F.count(F.lit(1)).alias("n"))
    paths = stored(paths, "quality-sites")
    overall = paths.agg(F.sum("good"), F.sum("n")).first()
    mean = min(1 - 1e-6, max(1e-6, (overall[0] or 0.0) / (overall[1] or 1)))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    sites = stored(paths.join(hosts, "host"), "quality-rates")
    good, n, host_good, host_n = map(F.col, ("good", "n", "host_good", "host_n"))
    of_hosts = hosts.agg(_spread(host_good / host_n, F.lit(mean), host_n), F.count(F.lit(1)), F.sum("host_n")).first()
    of_paths = sites.agg(_spread(good / n, host_good / host_n, n), F.count(F.lit(1)), F.sum("n")).first()
    host_prior = prior_documents(*[value or 0 for value in of_hosts])
    path_prior = prior_documents(*[value or 0 for value in of_paths])
    scored = attach_groups(rows, sites, ["host", "path"], "n")
    host_rate = (host_good - F.col("text_score") + host_prior * mean) / (host_n - 1 + host_prior)
    site = (good - F.col("text_score") + path_prior * host_rate) / (n - 1 + path_prior)
    site = F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = scored.withColumn("site_rate", site)
    odds = _logit(F.col("text_score")) + _logit(F.col("site_rate")) - _logit(F.lit(mean))
    scored = scored.withColumn("score", 1 / (1 + F.exp(-odds)))
    accepted = (F.col("score") >= ACCEPTED_FROM).alias("accepted")
    return scored.select("doc_id", "text_score", "site_rate", "score", accepted, "text_hash")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged; documents with a null id stay."""
    return without_rows(docs, quality(docs, labels).where("NOT accepted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, by their text, source and language."""
    return quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
