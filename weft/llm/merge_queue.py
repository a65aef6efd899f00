"""BPE by a queue of merges: texts to the ids of a tokenizer file, and back.

The symbols of a word form a doubly linked list. A queue holds every adjacent pair that can merge, lowest merge rank and then
leftmost first. A merge changes the pairs beside it; entries for pairs that are gone stay in the queue and are skipped.
"""

from __future__ import annotations

import heapq
import json
import os
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.bpe import SPLIT_PATTERN
from weft.sources.files import read_table

# Distinct words a task remembers, about 200 bytes each, before it starts anew.
REMEMBERED_WORDS = 600_000
# Ids that are handed on at a time, and characters above which a text is split word by word.
BLOCK_IDS = 500_000
LONG_TEXT = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary strings: itself if it shows, else one from code point 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(code) for code in range(256, 512))
    return [chr(byte) if byte in shown else next(others) for byte in range(256)]


class Merges:
    """The vocabulary and ranked merges of a byte-level BPE tokenizer file in JSON, without a normalizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.first_ids = [self.vocabulary[letter] for letter in byte_letters()]
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[left] << 32 | self.vocabulary[right]] = rank
            self.made.append(self.vocabulary[left + right])

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word."""
        rank_of, made, end = self.ranks.get, self.made, len(word)
        symbols = list(map(self.first_ids.__getitem__, word))
        # The rank of the pair that begins at each symbol; -1 if it can't merge or the symbol is gone.
        ranks = [rank_of(left << 32 | right, -1) for left, right in zip(symbols, symbols[1:])]
        ranks.append(-1)
        queue = [rank << 32 | at for at, rank in enumerate(ranks) if rank >= 0]
        if not queue:
            return symbols
        heapq.heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = heapq.heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            if ranks[at] != rank:
                continue
            gone = after[at]
            merged = symbols[at] = made[rank]
            symbols[gone] = ranks[gone] = rank = -1
            right = after[at] = after[gone]
            if right < end:
                before[right] = at
                rank = rank_of(merged << 32 | symbols[right], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | at)
            ranks[at] = rank
            left = before[at]
            if left >= 0:
                rank = ranks[left] = rank_of(symbols[left] << 32 | merged, -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | left)
        return [symbol for symbol in symbols if symbol >= 0]

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        known = {number: bytes(map(bytes_of.__getitem__, token)) for token, number in self.vocabulary.items()}
        return known | {number: token.encode() for token, number in self.added.items()}


class _Words(dict):
    """Words and the bytes of their 32-bit ids, worked out when first asked for."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.merges.encode(word.encode("utf-8", "replace")), "<i4").tobytes()
        return ids


def encoder(tokenizer_path: str):
    """A column function from text to its token ids (``array<int>``); null text gives no ids.

    The file's added tokens, such as an end-of-text mark, are found in texts as one id each; none is added around a text.
    ``tokenizer_path`` is a file on the driver.
    """
    merges = Merges(tokenizer_path)
    marks = sorted(merges.added, key=len, reverse=True)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(merges)
        pattern = regex.compile(SPLIT_PATTERN)
        mark = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

        def ids_of(text: str) -> bytes:
            if len(text) > LONG_TEXT:
                return b"".join(words[found[0]] for found in pattern.finditer(text))
            return b"".join(map(words.__getitem__, pattern.findall(text)))

        def whole(text: str) -> bytes:
            if mark is None or not any(token in text for token in marks):
                return ids_of(text)
            # Parts at odd places are the marks themselves.
            parts = enumerate(mark.split(text))
            return b"".join(merges.added[p].to_bytes(4, "little") if i % 2 else ids_of(p) for i, p in parts)

        for texts in batches:
            encoded, size = [], 0
            for text in texts:
                encoded.append(whole(text.as_py() or ""))
                size += len(encoded[-1]) // 4
                if size > BLOCK_IDS:
                    yield _lists(encoded)
                    encoded, size = [], 0
            if encoded:
                yield _lists(encoded)

    return F.arrow_udf(encode, "array<int>")


def _lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def decoder(tokenizer_path: str):
    """A column function from token ids to their text: the joined vocabulary strings, read as UTF-8. Null gives no text."""
    merges = Merges(tokenizer_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = merges.pieces().__getitem__
        for lists in batches:
            texts, size = [], 0
            for ids in lists:
                numbers = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                texts.append(b"".join(map(piece, numbers.tolist())).decode("utf-8", "replace"))
                size += len(numbers)
                if size > BLOCK_IDS:
                    yield pa.array(texts, pa.string())
                    texts, size = [], 0
            if texts:
                yield pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")


def document_token_texts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", encoder(tokenizer_path)("text").alias("token_ids"))
    both = ids.withColumn("decoded", decoder(tokenizer_path)("token_ids"))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
