"""Column expressions: text to numbers, joined keys, tokens, array elements, flags and seeded draws.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside whole-stage
code generation and composes with ``select``/``withColumns``. ``on_error`` is ``"null"`` (bad input gives
null) or ``"raise"`` (the first bad value fails the job with a message naming it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ON_ERROR = ("null", "raise")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_on_error(on_error: str) -> str:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    return on_error


def to_double(c: Column | str, on_error: str = "null") -> Column:
    """Text to double, ignoring surrounding spaces.

    Null stays null. Empty or non-numeric text (``n/a``, ``NaN``, ``1,5``) is null, or an error when
    ``on_error="raise"``.
    """
    check_on_error(on_error)
    text = F.trim(_col(c).cast("string"))
    is_number = text.rlike(NUMBER_PATTERN)
    parsed = F.when(is_number, text.cast("double"))
    if on_error == "null":
        return parsed
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).when(is_number, text.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a number: '"), _col(c), F.lit("'"))).cast("double")
    )


def join_columns(parts: list[Column | str], sep: str) -> Column:
    """Join parts with ``sep``; null if any part is null (unlike ``concat_ws``, which skips nulls)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat(*pieces)


def split_token(c: Column | str, separator: str, index: int, regex: bool = False) -> Column:
    """Token ``index`` (from 0) of ``c`` split on ``separator``; null when there are fewer tokens.

    ``separator`` is literal text unless ``regex=True``.
    """
    pattern = separator if regex else _java_quote(separator)
    return F.get(F.split(_col(c), pattern), index)


def element(c: Column | str, index: int, on_error: str = "null") -> Column:
    """Array element ``index`` (from 0). A null array or a missing element is null, or an error."""
    check_on_error(on_error)
    if on_error == "null":
        return F.get(_col(c), index)
    arr = _col(c)
    return F.when(arr.isNull(), F.lit(None)).when(F.size(arr) > index, F.get(arr, index)).otherwise(
        F.raise_error(F.lit(f"array has no element {index}"))
    )


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    return (_col(lo) + _col(hi)) / 2


def half_width(lo: Column | str, hi: Column | str) -> Column:
    return (_col(hi) - _col(lo)) / 2


def uniform(key: Column | str, seed: int, tag: str) -> Column:
    """A repeatable draw in [0, 1) from a row key.

    The draw hashes ``"<seed>:<tag>:<key>"`` with MD5 and reads the first 52 bits, as many as a double holds exactly, so it depends only on
    the row key, never on partitioning or task order. Give every independent draw its own ``tag``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), _col(key).cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return bits / F.lit(float(1 << 52))


def uniform_int(key: Column | str, seed: int, tag: str, n: int | Column) -> Column:
    """A repeatable integer in [0, n)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(key, seed, tag) * n_col).cast("bigint")


def uniform_range(key: Column | str, seed: int, tag: str, lo: float, hi: float) -> Column:
    """A repeatable double in [lo, hi)."""
    return F.lit(float(lo)) + uniform(key, seed, tag) * F.lit(float(hi - lo))


def _java_quote(text: str) -> str:
    """Quote literal text for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)
