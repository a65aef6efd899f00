"""The merge queue against the public tokenizer library."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm.merge_queue import Merges, decoder, document_token_texts, encoder
from weft.sources.files import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_match_the_public_library(spark, odd_tables, path):
    library = Tokenizer.from_file(path)
    # Made up: nothing, long runs, marks inside texts, rare white space, letters of several scripts.
    odd = [
        None, "", "ab" * 9000, "a" * 5001, " \n\t " * 99, "x <|endoftext|>  y<|endoftext|><|endoftext|>", "<|endoftext|",
        "  <|endoftext|>", "'ll we're 12345 \x1c\x85 　 ñ\U0001f600  ​", "Ünïcödé 中文字 हिन्दी ١٢٣ ²½", "\x00\x01\x7f",
    ]
    docs = read_table(spark, odd_tables, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1 - i, text) for i, text in enumerate(odd)], docs.schema))
    rows = docs.withColumn("ids", encoder(path)("text")).withColumn("back", decoder(path)("ids")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_broken_characters_decode_as_the_library_does(spark, path):
    library, merges = Tokenizer.from_file(path), Merges(path)
    cut = [merges.encode("é中😀".encode())[:n] for n in range(1, 6)] + [[merges.first_ids[b] for b in b"a\xff\xe4\xb8b\xf0\x9f"]]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(cut)] + [(99, None)], "i int, ids array<int>")
    found = {row.i: row.text for row in rows.select("i", decoder(path)("ids").alias("text")).collect()}
    assert found.pop(99) == ""
    assert found == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(cut)}


def test_empty_tables_give_no_rows(spark, odd_tables, path):
    docs = read_table(spark, odd_tables, "documents").limit(0)
    assert docs.select(decoder(path)(encoder(path)(F.col("text")))).count() == 0


def test_every_document_comes_back(spark, odd_tables, path):
    docs = read_table(spark, odd_tables, "documents").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    both = document_token_texts(spark, odd_tables, path).join(docs, "doc_id")
    assert both.where("decoded_sha256 = own").count() == both.count() == docs.count()
