"""Toxicity: weighted transducers over sentences, whose insults are learned from labelled documents.

Three transducers read a sentence and give each word a weight: less within the reach of a negation or of reported speech,
more for an insult near the person it is aimed at. Two more read those weights and accept insults and threats; a threat is a
path from someone who acts over an act to someone it is aimed at, who comes before the act in some languages. A text's score
comes from the paths accepted in its sentences.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.logistic import fit_logistic
from weft.operators.groups import stored
from weft.sources.files import read_table

# Labelled documents to learn from, at most; they are picked by a hash of their id.
TRAINING_ROWS = 10_000
# Most insults kept, those with the greatest weights.
LEXICON_SIZE = 20_000
# Lengths of word beginnings that can be an insult, so that inflected and compound forms match.
STEM_LENGTHS = range(3, 9)
# Least share of the texts with an insult that are toxic.
LEAST_SHARE = 0.9
# Stems expected to be picked by chance, at most.
CHANCE_STEMS = 0.2
# Words whose weights a task remembers.
REMEMBERED_WORDS = 1_000_000
# Documents scored at least this high are predicted to be toxic.
TOXIC_FROM = 0.3

# English, German, French and Spanish words that the transducers tell apart. Contractions are cut at the apostrophe.
TARGETS = frozenset(
    "you your he she they him her them du dich dir ihr euch sie ihn ihnen tu te toi vous vosotros usted ustedes".split()
)
# Targets that are never the subject of a sentence, so they may come before whoever acts.
OBJECTS = frozenset("dich dir euch te".split())
# Some Spanish verbs name who acts by their form.
ACTORS = frozenset("i we ich wir je nous yo nosotros voy vamos quiero queremos".split())
OWN_THREATS = frozenset("mataré mataremos golpearé golpearemos".split())
AIMED_THREATS = frozenset("matarte golpearte".split())
# Acts whose target may come first; an English one has its target after it.
TARGET_FIRST = frozenset(
    "töten umbringen verletzen schlagen verprügeln erschießen erstechen tuer frapper blesser étrangler matar golpear apuñalar".split()
)
ACTS = frozenset("kill murder hurt destroy beat burn stab shoot strangle choke drown punch".split())
THREATS = ACTS | TARGET_FIRST | OWN_THREATS | AIMED_THREATS
NEGATIONS = frozenset(
    "not no never nobody isn aren wasn weren doesn didn wouldn couldn nicht kein keine keinen nie niemals pas jamais nunca jamás".split()
)
REPORTS = frozenset("said says wrote writes quoted called sagte sagt schrieb écrit disait dit dijo dice escribió".split())
# Words and marks at which a phrase ends.
BREAKS = frozenset("but because although aber sondern weil mais parce pero sino porque".split()) | {","}
QUOTES = frozenset('"“”„«»')
TARGETED, NEGATED, REPORTED, THREAT = 1.25, 0.5, 0.6, 4.0
# Words that a negation or a target reaches, and those between a closing quotation mark and who said it.
REACH = 3

# Who threatens whom: from each state, the kinds of word that lead on. Any other word changes nothing.
THREAT_PATHS = {
    "start": {"object": "target first", "actor": "acting", "own threat": "acted"},
    "target first": {"actor": "aimed", "own threat": "threat"},
    "acting": {"target": "aimed", "object": "aimed", "act": "acted", "late act": "acted", "own threat": "acted", "aimed threat": "threat"},
    "aimed": {"act": "acted", "late act": "threat", "own threat": "threat", "aimed threat": "threat"},
    "acted": {"target": "threat", "object": "threat"},
}
_KINDS = {
    word: kind
    for kind, words in (
        ("target", TARGETS - OBJECTS),
        ("object", OBJECTS),
        ("actor", ACTORS),
        ("act", ACTS),
        ("late act", TARGET_FIRST),
        ("own threat", OWN_THREATS),
        ("aimed threat", AIMED_THREATS),
    )
    for word in words
}

_WORD = regex.compile(r"[^\W\d_]+")
_TOKEN = regex.compile(r'[^\W\d_]+|[,"“”„«»]')
# A sentence goes on after a mark inside quotation marks.
_SENTENCE = regex.compile(r'[.!?;]+(?![.!?;"”“»])|\n+')


def within_reach(tokens: list[str], openers: frozenset[str]) -> list[bool]:
    """Whether each word is one of the ``REACH`` words after an opener, with no break or quotation mark between."""
    left, found = 0, []
    for token in tokens:
        found.append(left > 0)
        left = REACH if token in openers else 0 if token in BREAKS or token in QUOTES else max(0, left - 1)
    return found


def reported(tokens: list[str]) -> list[bool]:
    """Whether someone is reported to have said each word.

    A report reaches the words after it, up to a closing quotation mark or a ``but``, and a quotation that ends just before it.
    """
    found, state = [], "own"
    for token in tokens:
        found.append(state != "own")
        if token in REPORTS:
            state = "told"
        elif token in QUOTES:
            state = {"told": "quoted", "quoted": "own", "own": "own"}[state]
        elif state == "told" and token in BREAKS and token != ",":
            state = "own"
    left, inside = 0, False
    for i in range(len(tokens) - 1, -1, -1):
        if tokens[i] in QUOTES:
            inside, left = not inside and left > 0, 0
        elif tokens[i] in REPORTS:
            left = REACH + 1
        elif not inside and tokens[i] != ",":
            left = max(0, left - 1)
        found[i] |= inside
    return found


class Grammar:
    """The transducers, with learned insults and the calibration from evidence to a score."""

    def __init__(self, insults: dict[str, float], slope: float = 1.0, intercept: float = 0.0):
        self.insults, self.slope, self.intercept = insults, slope, intercept
        self.known: dict[str, float] = {}

    def insult(self, word: str) -> float:
        """Weight of the heaviest insult that the word begins with."""
        weight = self.known.get(word)
        if weight is None:
            weight = max((self.insults.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = weight
        return weight

    def sentence(self, tokens: list[str]) -> float:
        """Weight of the heaviest insult and the heaviest threat accepted; zero without either."""
        insults = [(i, weight) for i, token in enumerate(tokens) if (weight := self.insult(token))]
        if not insults and THREATS.isdisjoint(tokens):
            return 0.0
        weights = [
            (NEGATED if denied else 1.0) * (REPORTED if told else 1.0)
            for denied, told in zip(within_reach(tokens, NEGATIONS), reported(tokens))
        ]
        heaviest = 0.0
        if insults:
            after, before = within_reach(tokens, TARGETS), within_reach(tokens[::-1], TARGETS)[::-1]
            heaviest = max(weight * weights[i] * (TARGETED if after[i] or before[i] else 1.0) for i, weight in insults)
        return heaviest + THREAT * self.threat(tokens, weights)

    def threat(self, tokens: list[str], weights: list[float]) -> float:
        """Weight of the heaviest threat, which is that of its act; zero without one."""
        state, own, heaviest = "start", 1.0, 0.0
        for token, weight in zip(tokens, weights):
            following = THREAT_PATHS[state].get(_KINDS.get(token, ""))
            if following:
                state, own = following, weight if token in THREATS else own
            if state == "threat":
                state, heaviest = "start", max(heaviest, own)
        return heaviest

    def evidence(self, text: str | None) -> float:
        """Weights of all sentences, on a scale that grows ever slower."""
        text = (text or "").lower()
        words = set(_WORD.findall(text))
        if not any(map(self.insult, words)) and words.isdisjoint(THREATS):
            return 0.0
        return math.log1p(sum(self.sentence(_TOKEN.findall(s)) for s in _SENTENCE.split(text)))

    def score(self, text: str | None) -> float:
        odds = self.slope * self.evidence(text) + self.intercept
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = []
        for text in texts:
            words = set(_WORD.findall((text.as_py() or "").lower()))
            found.append(list({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}))
        yield pa.array(found, pa.list_(pa.string()))


def _weight(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-odds ratio of a stem between toxic and clean documents, less two standard errors."""
    a, b = toxic + 0.5, clean + 0.5
    ratio = F.log(a / (n_toxic - toxic + 0.5)) - F.log(b / (n_clean - clean + 0.5))
    return ratio - 2 * F.sqrt(1 / a + 1 / b)


def _least_documents(spread: dict[int, int], share: float) -> int:
    """Toxic documents that must hold a stem, so that hardly any stem is picked by chance.

    ``spread`` counts the stems by the documents that hold them, and ``share`` of all documents are toxic. A stem
    held by ``n`` documents is in toxic ones only, by chance, with the probability ``share ** n``.
    """
    n = 3
    while sum(stems for held, stems in spread.items() if held >= n) * share**n > CHANCE_STEMS:
        n += 1
    return n


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Grammar:
    """Insults and calibration from at most ``rows`` labelled documents.

    Stems are weighed by the different texts that hold them. To calibrate, each half of the documents is scored with the
    insults of the other half, so that a stem is never judged by the documents that it was learned from.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int").alias("half")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", half, "text")
    texts = stored(texts.dropDuplicates(["text"]), "labelled-texts")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in texts.groupBy("half", "toxic").count().collect()}
    stems = texts.select("toxic", "half", F.explode(F.arrow_udf(_stems, "array<string>")("text")).alias("stem"))

    def held(toxic: int, part: int) -> Column:
        return F.count(F.when((F.col("toxic") == toxic) & (F.col("half") == part), 1))

    counts = stems.groupBy("stem").agg(*[held(t, h).alias(f"n{t}{h}") for t in (0, 1) for h in (0, 1)])
    counts = stored(counts.where("n00 + n01 + n10 + n11 > 2"), "stems")
    insults = {}
    for name, parts in (("all", (0, 1)), ("first", (0,)), ("second", (1,))):
        toxic, clean = (sum((F.col(f"n{t}{h}") for h in parts), F.lit(0)) for t in (1, 0))
        n_toxic, n_clean = (sum(sizes.get((h, t), 0) for h in parts) for t in (1, 0))
        spread = {r["held"]: r["count"] for r in counts.groupBy((toxic + clean).alias("held")).count().collect()}
        enough = _least_documents(spread, n_toxic / max(1, n_toxic + n_clean))
        weighed = counts.where((toxic >= enough) & (toxic >= LEAST_SHARE * (toxic + clean))).select("stem", _weight(toxic, clean, n_toxic, n_clean).alias("weight"))
        best = weighed.where("weight > 0").orderBy(F.desc("weight"), "stem").limit(LEXICON_SIZE)
        insults[name] = {r["stem"]: r["weight"] for r in best.toArrow().to_pylist()}

    def evidence(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        of_other_half = Grammar(insults["second"]), Grammar(insults["first"])
        for texts, halves in batches:
            yield pa.array([of_other_half[h.as_py()].evidence(t.as_py()) for t, h in zip(texts, halves)], pa.float64())

    judged = texts.select("toxic", F.arrow_udf(evidence, "double")("text", "half").alias("evidence")).toArrow()
    slope, intercept = fit_logistic(np.array(judged["evidence"]), np.array(judged["toxic"], float))
    return Grammar(insults["all"], max(0.0, float(slope)), float(intercept))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document: how likely it is to be labelled toxic, from its text alone.

    Null and empty texts hold no insult or threat and get the base score. Without labels there are no insults, and every
    text gets the score 0.5 unless it holds a threat. Repeated rows are scored alike.
    """
    grammar = learn_grammar(docs, labels)
    insults, slope, intercept = grammar.insults, grammar.slope, grammar.intercept

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(insults, slope, intercept)
        for texts in batches:
            yield pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return docs.select("doc_id", F.arrow_udf(score, "double")("text").alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of a quarter of them, picked by a checksum of the id, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scores = toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
