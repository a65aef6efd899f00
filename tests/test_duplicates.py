"""Venues with several records, on invented rows and against a comparison of all pairs."""

from __future__ import annotations

import random

from weft.plans.duplicates import alike_pairs, same_venues

COLUMNS = "OBJECTID string, NAME string, ADDRESS1 string"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _alike(a: str, b: str) -> bool:
    return _edits(a, b) <= max(len(a), len(b)) // 5


def test_chains_copies_and_empty_texts(spark):
    rows = [
        # Each of the first three is one edit from the next; the first and third are two apart, which is too many.
        ("10", "Café Rio", "12 Oak St"),
        ("9", "cafe -  RIO", "12 oak st."),
        ("30", "cafe ria", "12 oak st"),
        ("4", "Cafe Rio", "13 Oak St"),
        ("5", "Blue Door", "7 Elm Way"),
        ("6", "BLUE DOOR!", "7, elm way"),
        ("7", "***", "7 Elm Way"),
        ("8", "***", "7 Elm Way"),
        ("11", None, "7 Elm Way"),
        (None, "Blue Door", "7 Elm Way"),
        ("12", "Blue Door", None),
    ]
    found = {tuple(r) for r in same_venues(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {("10", "10", 3), ("9", "10", 3), ("30", "10", 3), ("5", "5", 2), ("6", "5", 2)}
    assert same_venues(spark.createDataFrame([], COLUMNS)).count() == 0


def test_no_pair_is_missed(spark):
    draw = random.Random(5)
    forms = set()
    for size in [1, 3, 4, 5, 6, 9, 10, 11, 14, 15, 19, 20, 24, 25, 31, 40, 41, 44, 50, 61]:
        start = "".join(draw.choices("abé ", k=size)).strip() or "a"
        for _ in range(14):
            name = list(start)
            for _ in range(draw.randint(0, size // 4 + 1)):
                at = draw.randrange(len(name) + 1)
                name[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "é"])
            forms.add(("".join(name).strip() or "b", draw.choice(["1 oak street", "1 oak stret", "1 elm way", "2 oak street"])))
    rows = [(f"{i:03}", *form) for i, form in enumerate(sorted(forms))]
    expected = {
        (a, b)
        for a, name, address in rows
        for b, other, there in rows
        if a < b and address.split()[0] == there.split()[0] and _alike(name, other) and _alike(address, there)
    }
    pairs = alike_pairs(spark.createDataFrame(rows, "node string, name string, address string")).collect()
    assert {(min(p), max(p)) for p in pairs} == expected and len(expected) > 100
