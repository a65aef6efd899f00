"""Projection operators: tag, add, rename, drop, copy, derive, cast, flatten, conform and type records.

Each returns a new DataFrame and adds exactly one ``Project`` to the plan (no shuffle, no Python), so
chains of them collapse into a single code-generated stage. Unlike the permissive DataFrame methods, the
renaming and dropping operators fail on a column the table lacks: a silently skipped rename in a feed
conformer is a data bug.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.columns import check_on_error, to_double


def _q(name: str) -> Column:
    """A top-level column by its exact name, even if it holds dots or spaces."""
    return F.col(f"`{name}`")


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}; table has {df.columns}")


def add_constant(df: DataFrame, name: str, value, dtype: str | None = None) -> DataFrame:
    """Tag every row with a literal, such as the source it came from."""
    lit = F.lit(value) if dtype is None else F.lit(value).cast(dtype)
    return df.withColumn(name, lit)


def add_null(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add an all-null column of a declared type (never an untyped null, which writers reject)."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place by ``{old: new}``; fails on an old name the table lacks."""
    require_columns(df, list(mapping))
    return df.select(*[_q(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns by name; fails on a name the table lacks. Rows that become equal all stay."""
    require_columns(df, names)
    drop = set(names)
    return df.select(*[_q(c) for c in df.columns if c not in drop])


def copy_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Duplicate columns as ``{new: existing}``, values and types unchanged."""
    require_columns(df, list(mapping.values()))
    return df.withColumns({new: _q(old) for new, old in mapping.items()})


def with_expression(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Derive a column from SQL expression text. The text is parsed here, before any row is read."""
    return df.withColumn(name, F.expr(sql))


def cast_to_double(
    df: DataFrame, mapping: Mapping[str, str], on_error: str = "null", replace: bool = True
) -> DataFrame:
    """Cast text columns to double as ``{new: existing}``.

    With ``replace`` the new column (or all that come from it) takes the old one's place; otherwise it is appended. Surrounding spaces
    are ignored; empty or non-numeric text is null, or an error with ``on_error="raise"``.
    """
    check_on_error(on_error)
    require_columns(df, list(mapping.values()))
    if not replace:
        return df.withColumns({new: to_double(_q(old), on_error) for new, old in mapping.items()})
    out = []
    for c in df.columns:
        new = [to_double(_q(c), on_error).alias(name) for name, old in mapping.items() if old == c]
        out += new or [_q(c)]
    return df.select(*out)


def flatten_struct(
    df: DataFrame, struct: str, keep: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Lift every member of a struct column to a top-level column of the same name.

    ``keep`` columns come first; the struct itself and ``drop`` columns are removed. Members that are
    structs or arrays stay nested.
    """
    require_columns(df, [struct, *keep, *drop])
    members = df.schema[struct].dataType
    if not isinstance(members, T.StructType):
        raise TypeError(f"{struct} is not a struct")
    return df.select(*[_q(c) for c in keep], *[_q(struct)[f.name].alias(f.name) for f in members.fields])


def conform(
    df: DataFrame,
    target: T.StructType | str,
    mapping: Mapping[str, Column | str | None],
    on_error: str = "null",
) -> DataFrame:
    """Map a source onto a target schema in one ``select``.

    ``mapping`` gives each target column its source: a column name or nested path, a ``Column``, or None
    for a typed null. Every value is cast to the target type, so sources of different shapes union
    cleanly. Numbers held as text go through :func:`to_double` rules (``on_error`` applies); other casts
    are Spark's. An unknown source column fails here.
    """
    schema = T.StructType.fromDDL(target) if isinstance(target, str) else target
    missing = [f.name for f in schema.fields if f.name not in mapping]
    if missing:
        raise ValueError(f"no source given for target columns {missing}")
    out = []
    for f in schema.fields:
        src = mapping[f.name]
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        col = F.col(src) if isinstance(src, str) else src
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and isinstance(
            df.select(col).schema.fields[0].dataType, T.StringType
        ):
            col = to_double(col, on_error)
        out.append(col.cast(f.dataType).alias(f.name))
    return df.select(*out)


def _exact_cast(src: Column, source: T.DataType, target: T.DataType) -> Column:
    """``src`` as ``target``, or null where it does not fit; a number must not lose digits to fit."""
    converted = src.try_cast(target)
    if isinstance(source, T.NumericType) and isinstance(target, (T.IntegralType, T.DecimalType)):
        return F.when(converted.try_cast(source) == src, converted)
    return converted


def typed_records(
    df: DataFrame,
    schema: T.StructType | str,
    required: Sequence[str] = (),
    on_error: str = "raise",
) -> DataFrame:
    """Pick fields by name into a declared record type and return an untyped table.

    Fields are matched by name whatever the input order; extra input columns are dropped; a declared
    field the input lacks is an error. A null in a ``required`` field fails the job. A value that does
    not fit its declared type fails (``on_error="raise"``) or becomes null (``"null"``).
    """
    check_on_error(on_error)
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_columns(df, [f.name for f in schema.fields])
    unknown = set(required) - {f.name for f in schema.fields}
    if unknown:
        raise ValueError(f"required fields not declared: {sorted(unknown)}")
    out = []
    for f in schema.fields:
        src = _q(f.name)
        same_type = df.schema[f.name].dataType == f.dataType
        if same_type:
            col = src
        elif on_error == "null":
            col = _exact_cast(src, df.schema[f.name].dataType, f.dataType)
        else:
            converted = _exact_cast(src, df.schema[f.name].dataType, f.dataType)
            col = F.when(src.isNull() | converted.isNotNull(), converted).otherwise(
                F.raise_error(
                    F.concat(F.lit(f"field {f.name} is not {f.dataType.simpleString()}: '"), src.cast("string"), F.lit("'"))
                ).cast(f.dataType)
            )
        if f.name in required:
            col = F.when(src.isNull(), F.raise_error(F.lit(f"required field {f.name} is null")).cast(f.dataType)).otherwise(col)
        out.append(col.alias(f.name))
    return df.select(*out)
