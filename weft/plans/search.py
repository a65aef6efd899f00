"""Search of the book catalogue: the titles that match phrases best, by the BM25 measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.sources.files import read_table

# Letters, accent marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How soon repeats of a word stop counting, and how much longer titles count less.
SATURATION, LENGTH_SHARE = 1.2, 0.75
SAMPLE_PHRASES = ("salt rope", "MARÉES and night", "a long winter")


def words(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def search_titles(books: DataFrame, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best books for each phrase: ``phrase``, ``rank``, ``id``, ``title``, ``score``.

    A rare word counts more than a common one, and a word in a short title more than in a long one. Rows with the same
    ``id`` are one book; books without a word in their title don't count. Scores are rounded to six decimals; ties go to
    the smaller id. Titles are read word by word, and only words that some phrase asks for are shuffled.
    """
    spark = books.sparkSession
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    titles = books.select("id", "title", words(F.col("title")).alias("words")).where("size(words) > 0").dropDuplicates(["id"])
    titles = titles.withColumn("length", F.size("words"))
    n_books, mean_length = titles.agg(F.count(F.lit(1)), F.avg("length")).first()

    held = titles.select("id", "title", "length", F.explode("words").alias("word"))
    held = held.join(F.broadcast(asked.select("word").distinct()), "word")
    held = held.groupBy("id", "title", "length", "word").agg(F.count(F.lit(1)).alias("times"))
    books_with = held.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    rarity = F.log(1 + (n_books - F.col("books") + 0.5) / (F.col("books") + 0.5))
    length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + length)

    # The phrases came from the caller, so their words are few enough to send to every task.
    found = held.join(F.broadcast(asked.join(books_with, "word")), "word").groupBy("phrase", "id", "title")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "id")
    found = found.agg(F.round(F.sum(weight), 6).alias("score")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("phrase", "rank", "id", "title", "score")


def book_search(spark: SparkSession, tables: str, phrases: tuple[str, ...] = SAMPLE_PHRASES, k: int = 10) -> DataFrame:
    """The catalogue's best titles for a few phrases."""
    return search_titles(read_table(spark, tables, "books"), list(phrases), k)


_WORDS = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')"
BOOK_SEARCH_SQL = f"""
WITH b AS (SELECT DISTINCT id, title, {_WORDS.format('title')} AS words FROM books WHERE len(words) > 0),
     s AS (SELECT count(*) AS n, avg(len(words)) AS a FROM b),
     p AS (SELECT phrase, unnest(list_distinct({_WORDS.format('phrase')})) AS word
           FROM (SELECT unnest([{', '.join(f"'{phrase}'" for phrase in SAMPLE_PHRASES)}]) AS phrase)),
     t AS (SELECT id, title, len(words) AS l, unnest(words) AS word FROM b),
     f AS (SELECT id, title, l, word, count(*) AS f FROM t GROUP BY ALL),
     d AS (SELECT word, count(*) AS d FROM f GROUP BY ALL),
     r AS (SELECT phrase, id, title, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
           FROM p JOIN f USING (word) JOIN d USING (word) CROSS JOIN s GROUP BY ALL)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS INTEGER) AS rank, id, title, score
FROM r QUALIFY rank <= 10
"""
