"""Byte-level BPE: texts to token ids and back, by a public rank file.

Each distinct word is encoded once per task: its bytes start as tokens, and the adjacent pair whose joined bytes
have the lowest rank is merged until none is left. All new words of a batch are merged side by side.
"""

from __future__ import annotations

import base64
import heapq
import os
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.files import read_table

# How public rank files of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words a task remembers, and characters of text that it splits at a time.
REMEMBERED_WORDS = 200_000
CHUNK_CHARS = 1_000_000
# Texts decoded at a time.
DECODED_ROWS = 200
# Longer words are merged one by one, in time that hardly grows faster than their length.
LONG_WORD = 48

_NO_RANK = np.int64(1) << 31


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines ``<base64 of the bytes> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordEncoder:
    """Merges the bytes of words by rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(int(k), _NO_RANK) for k in self.keys], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], _NO_RANK)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of little-endian 32-bit integers."""
        out: list[bytes | None] = [None] * len(words)
        rest = []
        for i, word in enumerate(words):
            whole = self.ranks.get(word)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(word) > LONG_WORD:
                out[i] = np.array(self._merge_long(word), "<i4").tobytes()
            elif word:
                rest.append(i)
            else:
                out[i] = b""
        if rest:
            for i, ids in zip(rest, self._merge_together([words[i] for i in rest])):
                out[i] = ids
        return out

    def _merge_together(self, words: list[bytes]) -> list[bytes]:
        """Merge one pair of every word at a time, dropping words from the arrays once they are done."""
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(ids), _NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self.pair_ranks(ids[inside], ids[inside + 1])
        done_ids, done_words = [], []
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks << 31 | np.arange(len(ids)), first)
            going = lowest >> 31 < _NO_RANK
            if not going.all():
                still = np.repeat(going, np.diff(np.r_[first, len(ids)]))
                done_ids.append(ids[~still])
                done_words.append(word[~still])
                moved = np.cumsum(still) - 1
                ids, word, ranks, lowest = ids[still], word[still], ranks[still], lowest[going]
                at = moved[lowest & 0x7FFFFFFF]
            else:
                at = lowest & 0x7FFFFFFF
            if not len(ids):
                break
            ids[at] = ranks[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[at] = _NO_RANK
            for left in (at, at - 1):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                left = left[word[left] == word[left + 1]]
                ranks[left] = self.pair_ranks(ids[left], ids[left + 1])
        all_words = np.concatenate(done_words)
        order = np.argsort(all_words, kind="stable")
        flat = np.concatenate(done_ids)[order].astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(all_words, minlength=len(words))) * 4).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> list[int]:
        """Merge one long word with a queue of its pairs, lowest rank and then leftmost first."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        queue: list[tuple[int, int, bytes]] = []

        def push(i: int) -> None:
            if i >= 0 and after[i] < len(word):
                joined = parts[i] + parts[after[i]]
                if joined in self.ranks:
                    heapq.heappush(queue, (self.ranks[joined], i, joined))

        for i in range(len(word)):
            push(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(word) or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            push(i)
            push(before[i])
        return [self.ranks[p] for p in parts if p is not None]


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for scalar in texts:
        chunk.append(scalar.as_py() or "")
        size += len(chunk[-1])
        if size > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encoder(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A column function from text to its token ids (``array<int>``); null text gives no ids.

    Every character is ordinary text: no special tokens. ``ranks_path`` is a file on the driver.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordEncoder(ranks)
        split = regex.compile(pattern).findall
        known: dict[str, bytes] = {}
        for texts in batches:
            for chunk in _chunks(texts):
                pieces = [split(text) for text in chunk]
                new = list(set().union(*pieces) - known.keys())
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known = {}
                    new = list(set().union(*pieces))
                known.update(zip(new, words.encode([w.encode("utf-8", "replace") for w in new])))
                encoded = [b"".join(map(known.__getitem__, own)) for own in pieces]
                offsets = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
                flat = np.frombuffer(b"".join(encoded), "<i4")
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))

    return F.arrow_udf(encode, "array<int>")


def decoder(ranks_path: str):
    """A column function from token ids to the bytes they stand for; null gives no bytes."""
    ranks = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: token for token, rank in ranks.items()}
        for lists in batches:
            for start in range(0, len(lists), DECODED_ROWS):
                part = lists.slice(start, DECODED_ROWS)
                yield pa.array([b"".join(map(pieces.__getitem__, ids or ())) for ids in part.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")


def token_ids(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_column``, replacing a column of that name."""
    return docs.withColumn(ids_column, encoder(ranks_path)(F.col(text_column)))


def document_tokens(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ids = token_ids(docs, ranks_path).select("doc_id", "token_ids")
    both = ids.withColumn("decoded", decoder(ranks_path)("token_ids"))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
