"""Copies, benchmark passages, repeated passages and near copies, compared with brute force on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.llm.contamination import ItemSearch, clean_documents, contamination
from weft.llm.exact import distinct_texts, exact_duplicates
from weft.llm.passages import repeated_passages, without_repeated_passages
from weft.llm.similar import linked, near_duplicates, one_of_each_class, prefix_length
from weft.operators.components import connected_components
from weft.sources.files import read_table

DOCS = "doc_id long, text string, lang string, digest string, keep_id string, body string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "d", "k", "b") for i, t in rows], DOCS)


def sentence(rng, n):
    return " ".join(rng.choice([f"w{i}" for i in range(500)], n))


def test_exact_copies(spark):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (5, ""), (None, "a"), (None, "z"), (7, "é" * 200_000)]
    found = exact_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = [t or "" for _, t in rows]
    for r in found:
        same = [i for i, t in rows if hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256]
        keep = max((i for i in same if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
    kept = distinct_texts(documents(spark, rows)).collect()
    assert len(kept) == len(set(texts)) and {r.doc_id for r in kept} == {2, 3, 5, None, 7}
    assert distinct_texts(documents(spark, rows)).columns == documents(spark, rows).columns
    assert exact_duplicates(documents(spark, [])).count() == 0


def brute_contamination(text, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    ids.add(item_id)
    return len(own), len(hit), ids - {None}


def test_contamination_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([10, 11, 30, 3, 1, 40])]
    items += [(6, None), (7, " -- "), (None, items[2][1]), (3, items[3][1]), (8, "Straße_Über 12"), (9, items[2][1])]
    texts = [f"{sentence(rng, 8)} {items[k][1]}, {sentence(rng, 9)}" for k in (0, 1, 2, 3, 5)]
    texts += [items[2][1].upper(), items[2][1][20:-20], "x straße über-12 y", None, "", "!!", "a" * 100_000]
    docs = documents(spark, enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (4 << 20, 60):  # the second takes several passes
        monkeypatch.setattr("weft.llm.contamination.PASS_BYTES", size)
        found = {r.doc_id: r for r in contamination(docs, benchmark).collect()}
        for i, text in enumerate(texts):
            assert (found[i].n_words, found[i].n_hit, set(found[i].items)) == brute_contamination(text, items), text
        clean = {r.doc_id for r in clean_documents(docs, benchmark).collect()}
        assert clean == {i for i in found if found[i].n_hit == 0}
    nothing = contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit"), F.count("*")).first()
    assert tuple(nothing) == (0, len(texts))


def test_contamination_of_given_tables(spark, odd_tables):
    items = [tuple(r) for r in read_table(spark, odd_tables, "benchmark").select("item_id", "text").collect()]
    search = ItemSearch(items)
    for r in read_table(spark, odd_tables, "documents").limit(60).collect():
        found = search(r.text)
        assert (found["n_words"], set(found["items"])) == brute_contamination(r.text, items)[::2]


def test_repeated_passages(spark):
    rng = np.random.default_rng(5)
    long, other, short = sentence(rng, 60), sentence(rng, 45), sentence(rng, 5)
    half = long.split(" ")
    split = " ".join(half[:30]) + "\n\n" + " ".join(half[30:])
    rows = [
        (1, f"{short}\n{long}\nfirst"),
        (2, f"{short}\nsecond\n{long.upper()}  \n{other}"),
        (3, other),
        (4, f"x\n{split}\ny"),
        (5, f"{split}"),
        (6, None),
        (7, ""),
        (None, long),
        (9, f"{other}\nz\n{other}"),
    ]
    cleaned = {r.doc_id: r for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert len(cleaned) == len(rows)
    for same in (1, 4, 6, 7, None):
        assert cleaned[same].text == dict(rows)[same] and cleaned[same].removed == []
    # A repeated line of five words goes too.
    assert cleaned[2].text == f"\nsecond\n\n{other}"
    assert [cleaned[i].text for i in (3, 5, 9)] == ["", "", "\nz\n"]
    for r in repeated_passages(documents(spark, rows)).collect():
        assert len(dict(rows)[r.doc_id][r.start : r.end].split()) == r.words
    assert ([r.first_id for r in cleaned[2].removed], cleaned[2].words_removed) == ([1, 1], 65)


def test_repeated_lines(spark):
    line, lines = "Read more about this here.", "Sign up for our news. It is free. You can leave at any time."
    rows = [
        (1, f"{line}\nown one\n{lines}\nAll rights reserved\n{line}"),
        (2, f"{line.upper()}\nown two\n  {lines}\nAll rights reserved"),
        (3, f"{lines} But not for us here.\nAnd so on. {line}"),
    ]
    found = {r.doc_id: r for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert found[1].text == f"{line}\nown one\n{lines}\nAll rights reserved\n"
    assert found[2].text == "\nown two\n\nAll rights reserved" and found[2].words_removed == 19
    assert found[3].text == rows[2][1]


def test_every_repeated_unit_can_be_removed(spark):
    rng = np.random.default_rng(8)
    sentences = [f"{sentence(rng, n)}." for n in (1, 1, 2, 3, 6, 9)]
    texts = ["".join(rng.choice(sentences) + rng.choice([" ", "  ", "\n"]) for _ in range(rng.integers(1, 6))) for _ in range(40)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        expected[i] = []
        for unit in re.split(r"(?<=\.)\s+", text.strip()):
            expected[i] += [] if unit in seen else unit.split()
            seen.add(unit)
    found = without_repeated_passages(documents(spark, enumerate(texts)), 1, 1, 1).collect()
    assert {r.doc_id: r.text.split() for r in found} == expected


def test_texts_that_share_an_id_keep_their_own(spark):
    line, other = "All of this was said before.", "But nobody has ever said this one."
    rows = [(1, f"one\n{line}"), (2, f"{line}\ntwo"), (2, other), (2, other), (3, f"{other}\nthree")]
    found = sorted((r.doc_id, r.text) for r in without_repeated_passages(documents(spark, rows)).collect())
    assert found == sorted([rows[0], (2, "\ntwo"), (2, other), (2, other), (3, "\nthree")])


def test_passages_inside_paragraphs(spark):
    rng = np.random.default_rng(6)
    passage = " ".join(f"{sentence(rng, n)}." for n in (20, 2, 25))
    ends = [f"{sentence(rng, 12)}." for _ in range(4)]
    rows = [(1, f"{ends[0]} {passage} {ends[1]}"), (2, f"{ends[2]}  {passage.replace(' ', '  ')} {ends[3]}"), (3, f"Yes. No. {ends[0]}")]
    found = {r.doc_id: r for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert [found[i].text for i in (1, 2, 3)] == [rows[0][1], f"{ends[2]}   {ends[3]}", rows[2][1]]
    assert found[2].words_removed == 47


def brute_links(texts, threshold=0.8):
    def runs(t):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [runs(t) for t in texts]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and (a == b or (a | b and len(a & b) / len(a | b) >= threshold)):
                links[i].add(j)
    return links


@pytest.mark.parametrize("block", [400, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("weft.llm.similar.BLOCK", block)
    rng = np.random.default_rng(9)
    texts = [None, "", "...", "one two", "One, two!", "one two three"]
    for group in range(12):
        start = sentence(rng, 120).split(" ")
        for copy in range(12):
            own = list(start)
            for _ in range(rng.integers(0, 5)):
                own[rng.integers(0, len(own))] = f"new{rng.integers(0, 10**6)}"
            texts.append(" ".join(own))
    links = brute_links(texts)
    found = {r.doc_id: r for r in near_duplicates(documents(spark, enumerate(texts))).collect()}
    assert len(found) == len(texts)
    total = sum(map(len, links.values()))
    assert 0.98 * total <= sum(r.links for r in found.values()) <= total
    for i in found:
        reached, queue = {i}, [i]
        while queue:
            queue += (new := links[queue.pop()] - reached)
            reached |= new
        assert found[i].class_id == min(reached)
    kept = one_of_each_class(documents(spark, enumerate(texts))).count()
    assert kept == len({r.class_id for r in found.values()})


def test_near_copies_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [(5, text), (5, text), (None, text), (6, "other words"), (6, text)])
    assert sorted((r.doc_id, r.class_id, r.links) for r in near_duplicates(docs).collect()) == [
        (5, 5, 2), (5, 5, 2), (6, 5, 2), (6, 6, 0),
    ]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_prefixes_shorten_until_recall():
    assert prefix_length(recall=0.0) == 10 and prefix_length(recall=1.0) == 1
    assert 1 - (1 - 0.8 ** prefix_length()) ** 20 >= 0.995 > 1 - (1 - 0.8 ** (prefix_length() + 1)) ** 20


def test_exactly_at_the_threshold():
    a, b = np.arange(9, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64)
    assert linked([a, b])[0, 1] and not linked([a, b + np.uint64(1)])[0, 1]


def test_components_match_union_find(spark):
    rng = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100)] + [(200, int(i)) for i in rng.integers(201, 400, 150)]
    edges += [tuple(map(int, e)) for e in rng.integers(500, 900, (250, 2))]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(x, find(x)) for x in root} and len(found) == len(root)
