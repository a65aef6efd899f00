"""Conversation repair: the cheapest edits that turn any list of turns into a well-formed conversation.

A well-formed conversation is empty, or pairs of a user and an assistant turn, after a system turn or not. Turns can be kept,
given another role, deleted or inserted. A chart over spans of turns finds the cheapest way, as in CYK parsing: a cell holds
the least (cost, audit) with which a span takes the pattern from one place to another.

The grammar is in Chomsky normal form. Its symbols are pairs of places (from, to); every pair makes two, (from, between)
and (between, to), and a turn or an inserted turn makes one. As there is such a rule for every place between, each split of a
span gives the same cells. So each span is split once, in halves, and a conversation takes time in proportion to its length.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in the pattern: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT, (START, "u"): USER, (SYSTEM, "u"): USER}
ENDS = (START, ASSISTANT)
NEW_ROLES = {"u": "user", "a": "assistant"}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
_SPACES = " \t\n\x0b\x0c\r"

Cells = dict[tuple[int, int], tuple[int, str]]


def _least(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for places, cell in found:
        if places not in cells or cell < cells[places]:
            cells[places] = cell
    return cells


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together.

    Among audits of equal cost for one span none begins another, as they have a letter for each turn and an insertion
    costs. So the least audits of the parts make the least audit of the whole.
    """
    return _least(
        [
            ((start, end), (cost + more, audit + rest))
            for (start, between), (cost, audit) in left.items()
            for (other, end), (more, rest) in right.items()
            if other == between
        ]
    )


@lru_cache(maxsize=1)
def inserted() -> Cells:
    """The cells of a span without turns: any number of inserted ones, closed under joining."""
    one = [(place, place) for place in range(4)], [(p, to) for (p, role), to in STEPS.items() if role in NEW_ROLES]
    cells = _least([(places, (0, "")) for places in one[0]] + [(places, (INSERT_COST, "I")) for places in one[1]])
    while (more := joined(cells, cells)) != cells:
        cells = more
    return cells


@lru_cache(maxsize=10_000)
def turn_cells(initial: str, fault: str) -> Cells:
    """The cells of one turn, with turns inserted before and after it."""
    edits = [((place, place), (DELETE_COST, "D")) for place in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for (place, role), to in STEPS.items():
            if role == initial:
                edits.append(((place, to), (extra, "K")))
            if role in NEW_ROLES:
                edits.append(((place, to), (extra + REROLE_COST, "R")))
        if not initial:
            edits += [((place, place), (extra, "K")) for place in range(4)]
    return joined(joined(inserted(), _least(edits)), inserted())


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost for turns ``(initial of the role, fault)``, and the initials of its edits; ties go to the least text."""
    spans = [turn_cells(*turn) for turn in turns] or [inserted()]
    while len(spans) > 1:
        pairs = [joined(left, right) for left, right in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][START, end] for end in ENDS if (START, end) in spans[0])


def repaired_roles(initials: list[str], audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that edits leave: the place of each in the list, or None if inserted, and its new role, or None if kept."""
    out: list[tuple[int | None, str | None]] = []
    place, at = START, 0
    for edit in audit:
        role = "a" if place == USER else "u"
        if edit in "RI":
            out.append((at if edit == "R" else None, NEW_ROLES[role]))
        elif edit == "K":
            out.append((at, None))
            role = initials[at]
        if edit != "D" and role:
            place = STEPS[place, role]
        at += edit != "I"
    return out


_REPORT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "edited array<struct<at: int, role: string>>"
)


def _report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for conversations in batches:
        rows = []
        for conversation in conversations.to_pylist():
            seen, faults = set(), []
            for turn in conversation:
                repeated = turn["digest"] in seen
                seen.add(turn["digest"])
                faults.append("blank" if turn["last"] == "" else "duplicate" if repeated else "" if turn["last"] in ".!?" else "truncated")
            initials = [turn["initial"] for turn in conversation]
            cost, audit = cheapest_edits(list(zip(initials, faults)))
            row = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
            row["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            edited = [{"at": at, "role": role} for at, role in repaired_roles(initials, audit)]
            rows.append(row | {"cost": cost, "audit": audit, "edited": edited})
        yield pa.array(rows, _REPORT_TYPE)


_COUNT = pa.int64()
_REPORT_TYPE = pa.struct(
    [(name, _COUNT) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("edited", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))]
)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``turns``, and of ``conversations`` if given, which may have no turns.

    Turns are ordered by ``turn``, nulls first, then role and text. A turn's first fault counts: ``blank`` (only white space),
    ``duplicate`` (role and text seen earlier), ``truncated`` (its last visible character ends no sentence). Blank and duplicate
    turns are deleted; a truncated turn that stays adds to the cost.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the least and the greatest; the number of turns with each
    fault; ``illegal``, neighbours whose roles don't follow each other; ``cost`` and ``audit`` of the cheapest repair, one
    initial per edit (Keep, Rerole, Delete, Insert), ties to the least text; ``repaired``, its turns with ``role`` and ``text``.

    Null roles and texts count as empty; a turn without a role can stay anywhere. Repeated rows are duplicates, rows with a
    null id form one conversation, and other columns are ignored. A conversation, which ends up in one row anyway, is put
    together in one task; Python sees only an initial, a digest and a last character of each turn.
    """
    own = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = turns.select("conv_id", own.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["own"].dataType).alias("own")))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("turns"))

    def sign(turn: Column) -> Column:
        return F.struct(
            F.substring(turn["role"], 1, 1).alias("initial"),
            F.substring(F.rtrim(turn["text"], F.lit(_SPACES)), -1, 1).alias("last"),
            F.unhex(F.md5(F.concat_ws(":", F.length(turn["role"]), turn["role"], turn["text"]))).alias("digest"),
        )

    found = whole.withColumn("report", F.arrow_udf(_report, _REPORT)(F.transform("turns", sign)))
    numbers = F.transform(F.filter("turns", lambda t: t["numbered"]), lambda t: t["turn"])
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))

    def edited(edit: Column) -> Column:
        turn = F.get("turns", edit["at"])
        return F.struct(
            F.coalesce(edit["role"], turn["role"]).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return found.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[f"report.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
        F.transform("report.edited", edited).alias("repaired"),
    )


def with_digest(repaired: DataFrame) -> DataFrame:
    """The report with ``repaired_sha256``, a digest of lines ``role:text``, in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
