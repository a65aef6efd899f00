"""Helpers for writing the SQL that states what each job returns, which tests run with DuckDB.

Each job module keeps, next to its code, SQL text that states what the job returns over the same tables
registered as views. These helpers spell out the shared rules once, so the SQL reads like the code.
"""

from __future__ import annotations

# Same number rule as weft.functions.columns.NUMBER_PATTERN, for a whole-text match.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def to_double(expr: str) -> str:
    """Text to double ignoring surrounding spaces; anything but a decimal number is null."""
    return f"(CASE WHEN regexp_full_match(trim({expr}), '{_NUMBER}') THEN CAST(trim({expr}) AS DOUBLE) END)"


def uniform(seed: int, tag: str, key: str) -> str:
    """The seeded draw in [0, 1) of weft.functions.columns.uniform."""
    return f"(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"
