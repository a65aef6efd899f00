"""Interval-estimate jobs: typed confidence bounds, midpoints, amplification and hit ratios.

The estimate table holds each county's rate and its confidence bounds as text (``n/a``, padded values
and nulls included). The jobs cast the bounds to doubles, derive the midpoint and half-width, and
amplify the table into copies for load testing. Every job is narrow (scan + project); the hit ratio is
one global aggregate.

Run from the command line to evaluate the amplified table in full and print its row count::

    python -m weft interval-midpoint rates.csv --mode full
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.columns import NUMBER_PATTERN, flag, half_width, midpoint, to_double
from weft.operators.conform import cast_to_double, copy_columns, drop_columns, with_expression
from weft.operators.functional import map_rows
from weft.operators.summary import hit_ratio
from weft.operators.unions import replicate, union_all
from weft.plans.sql import to_double as sql_double
from weft.session import scratch_path
from weft.sinks.files import write_and_reload
from weft.sinks.materialize import materialize
from weft.sources.files import read_csv, read_table

LOWER, UPPER, RATE = "lower_confidence_limit", "upper_confidence_limit", "birth_rate"

ESTIMATE_COLUMNS = [
    "year", "state", "county", "state_fips_code", "county_fips_code", "combined_fips_code", RATE, LOWER, UPPER,
]

# A decimal number as text, the same rule as weft.functions.columns.to_double.
NUMBER = re.compile(NUMBER_PATTERN)

# The amplification used by the load-test modes.
COPIES = 61

# Midpoint of the two bounds as SQL text, each bound read as a number (text that is not a number is null).
MIDPOINT_SQL_TEXT = (
    f"(try_cast(CASE WHEN trim({LOWER}) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$' "
    f"THEN trim({LOWER}) END AS DOUBLE) + "
    f"try_cast(CASE WHEN trim({UPPER}) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$' "
    f"THEN trim({UPPER}) END AS DOUBLE)) / 2"
)


def in_interval(lower: Column, rate: Column, upper: Column) -> Column:
    """True when ``lower <= rate <= upper``; null when any is null."""
    return (lower <= rate) & (rate <= upper)


def typed_bounds(df: DataFrame, on_error: str = "null") -> DataFrame:
    """The bound texts replaced in place by ``lcl`` and ``ucl`` doubles."""
    return cast_to_double(df, {"lcl": LOWER, "ucl": UPPER}, on_error)


def interval_midpoint(df: DataFrame, mode: str = "noop", copies: int = COPIES, on_error: str = "null") -> DataFrame:
    """The load-test pipeline: ``copies`` of every row, typed bounds, then by mode the derived columns.

    ``noop`` adds nothing; ``full`` adds ``avg``, ``lcl2`` and ``ucl2`` and drops them again (the optimizer
    removes them, so it equals ``noop``); any other mode keeps them. The mode ignores case.
    """
    typed = replicate(typed_bounds(df, on_error), copies)
    mode = (mode or "noop").lower()
    if mode == "noop":
        return typed
    derived = typed.withColumns(
        {"avg": midpoint("lcl", "ucl"), "lcl2": F.col("lcl"), "ucl2": F.col("ucl")}
    )
    if mode == "full":
        return drop_columns(derived, ["avg", "lcl2", "ucl2"])
    return derived


def interval_midpoint_twice(df: DataFrame, on_error: str = "null") -> DataFrame:
    """The table unioned with itself, bound texts kept, plus typed bounds, their midpoint and copies."""
    doubled = union_all([df, df])
    lcl, ucl = to_double(LOWER, on_error), to_double(UPPER, on_error)
    typed = doubled.withColumns({"lcl": lcl, "ucl": ucl})
    return typed.withColumns({"avg": midpoint("lcl", "ucl"), "lcl2": F.col("lcl"), "ucl2": F.col("ucl")})


def run_interval_midpoint(spark: SparkSession, csv_path: str, mode: str = "noop", on_error: str = "null") -> int:
    """Read the estimates CSV (every column text), run the pipeline, evaluate every column; return rows."""
    return materialize(interval_midpoint(read_csv(spark, csv_path), mode, on_error=on_error))


# Jobs over the estimate table.


def copy_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """The table plus ``lcl2`` and ``ucl2``, text copies of the two bounds."""
    return copy_columns(read_table(spark, tables, "rate_estimates"), {"lcl2": LOWER, "ucl2": UPPER})


def bound_midpoints(spark: SparkSession, tables: str) -> DataFrame:
    """The table plus ``avg``, derived from SQL expression text."""
    return with_expression(read_table(spark, tables, "rate_estimates"), "avg", MIDPOINT_SQL_TEXT)


def cast_bounds(spark: SparkSession, tables: str, on_error: str = "null") -> DataFrame:
    """The table with its bound texts replaced by ``lcl`` and ``ucl`` doubles."""
    return typed_bounds(read_table(spark, tables, "rate_estimates"), on_error)


def rate_in_interval(spark: SparkSession, tables: str) -> DataFrame:
    """The table plus ``in_interval``: 1 when the rate lies within its bounds, else 0."""
    df = read_table(spark, tables, "rate_estimates")
    pred = in_interval(to_double(LOWER), to_double(RATE), to_double(UPPER))
    return df.withColumn("in_interval", flag(pred))


def _row_in_interval(row: dict) -> tuple:
    """One estimate row to the same row plus its 0/1 in-interval flag, in plain Python."""

    def number(text):
        text = None if text is None else text.strip(" ")
        if not text or NUMBER.fullmatch(text) is None:
            return None
        return float(text)

    lo, rate, hi = number(row[LOWER]), number(row[RATE]), number(row[UPPER])
    inside = lo is not None and rate is not None and hi is not None and lo <= rate <= hi
    return tuple(row[c] for c in ESTIMATE_COLUMNS) + (1 if inside else 0,)


def rate_in_interval_by_function(spark: SparkSession, tables: str) -> DataFrame:
    """The in-interval flag computed by a user row function (Arrow batches into Python) instead of columns."""
    schema = ", ".join(f"{c} string" for c in ESTIMATE_COLUMNS) + ", in_interval int"
    return map_rows(read_table(spark, tables, "rate_estimates"), _row_in_interval, schema)


def rate_in_interval_ratio(spark: SparkSession, tables: str, scale: float = 1.0) -> DataFrame:
    """How many rates lie within their bounds, out of all rows, and the scaled share."""
    df = read_table(spark, tables, "rate_estimates")
    return hit_ratio(df, in_interval(to_double(LOWER), to_double(RATE), to_double(UPPER)), scale)


def replicate_estimates(spark: SparkSession, tables: str, copies: int = COPIES) -> DataFrame:
    """Every row of the table ``copies`` times."""
    return replicate(read_table(spark, tables, "rate_estimates"), copies)


def bound_midpoints_twice(spark: SparkSession, tables: str) -> DataFrame:
    """The table stacked on itself with typed bounds, midpoint and bound copies, bound texts kept."""
    return interval_midpoint_twice(read_table(spark, tables, "rate_estimates"))


def materialized_rows(spark: SparkSession, tables: str, on_error: str = "null") -> DataFrame:
    """Evaluate the amplified table with all derived columns in full; one row with its row count.

    The rows are computed and discarded on the executors; only the count comes back. With
    ``on_error="raise"`` the first bound that is not a number fails the job.
    """
    rows = materialize(interval_midpoint(read_table(spark, tables, "rate_estimates"), "keep", on_error=on_error))
    return spark.createDataFrame([(rows,)], "rows bigint")


def bound_arithmetic(spark: SparkSession, tables: str) -> DataFrame:
    """The table plus typed bounds, their midpoint and half-width."""
    df = read_table(spark, tables, "rate_estimates").withColumns({"lcl": to_double(LOWER), "ucl": to_double(UPPER)})
    return df.withColumns({"avg": midpoint("lcl", "ucl"), "half": half_width("lcl", "ucl")})


# SQL stating each job's result over the estimate table registered as a view.

_ALL = ", ".join(ESTIMATE_COLUMNS)
_OTHER = ", ".join(c for c in ESTIMATE_COLUMNS if c not in (LOWER, UPPER))
_LCL, _UCL, _RATE = sql_double(LOWER), sql_double(UPPER), sql_double(RATE)

COPIED_BOUNDS_SQL = f"SELECT {_ALL}, {LOWER} AS lcl2, {UPPER} AS ucl2 FROM rate_estimates"

BOUND_MIDPOINTS_SQL = f"SELECT {_ALL}, ({_LCL} + {_UCL}) / 2 AS avg FROM rate_estimates"

CAST_BOUNDS_SQL = f"SELECT {_OTHER}, {_LCL} AS lcl, {_UCL} AS ucl FROM rate_estimates"

RATE_IN_INTERVAL_SQL = (
    f"SELECT {_ALL}, CASE WHEN {_LCL} <= {_RATE} AND {_RATE} <= {_UCL} THEN 1 ELSE 0 END AS in_interval FROM rate_estimates"
)

RATE_IN_INTERVAL_RATIO_SQL = (
    f"SELECT count(*) FILTER (WHERE {_LCL} <= {_RATE} AND {_RATE} <= {_UCL}) AS hits, count(*) AS rows, "
    f"CASE WHEN count(*) > 0 THEN 1.0 * count(*) FILTER (WHERE {_LCL} <= {_RATE} AND {_RATE} <= {_UCL}) / count(*) END "
    "AS ratio FROM rate_estimates"
)

REPLICATED_ESTIMATES_SQL = f"SELECT {_ALL} FROM rate_estimates, range({COPIES})"

BOUND_ARITHMETIC_SQL = (
    f"SELECT {_ALL}, {_LCL} AS lcl, {_UCL} AS ucl, ({_LCL} + {_UCL}) / 2 AS avg, ({_UCL} - {_LCL}) / 2 AS half "
    "FROM rate_estimates"
)

INTERVAL_MIDPOINT_NOOP_SQL = f"SELECT {_OTHER}, {_LCL} AS lcl, {_UCL} AS ucl FROM rate_estimates, range({COPIES})"

INTERVAL_MIDPOINT_KEEP_SQL = (
    f"SELECT {_OTHER}, {_LCL} AS lcl, {_UCL} AS ucl, ({_LCL} + {_UCL}) / 2 AS avg, {_LCL} AS lcl2, {_UCL} AS ucl2 "
    f"FROM rate_estimates, range({COPIES})"
)

INTERVAL_MIDPOINT_TWICE_SQL = (
    f"SELECT {_ALL}, {_LCL} AS lcl, {_UCL} AS ucl, ({_LCL} + {_UCL}) / 2 AS avg, {_LCL} AS lcl2, {_UCL} AS ucl2 "
    "FROM rate_estimates, range(2)"
)

MATERIALIZED_ROWS_SQL = f"SELECT count(*) * {COPIES} AS rows FROM rate_estimates"


def county_rate_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each county's mean interval midpoint per year, beside that of its latest earlier year that has one."""
    rows = typed_bounds(read_table(spark, tables, "rate_estimates")).withColumn("mid", midpoint("lcl", "ucl"))
    years = rows.groupBy("combined_fips_code", "year").agg(F.count("mid").alias("estimates"), F.avg("mid").alias("midpoint"))
    earlier = Window.partitionBy("combined_fips_code").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("midpoint").isNotNull(), F.struct("year", "midpoint"))
    years = years.withColumn("previous", F.last(known, ignorenulls=True).over(earlier))
    return years.select(
        "combined_fips_code",
        "year",
        "estimates",
        "midpoint",
        F.col("previous.year").alias("previous_year"),
        F.col("previous.midpoint").alias("previous_midpoint"),
    )


COUNTY_RATE_TREND_SQL = f"""
WITH y AS (SELECT combined_fips_code AS c, year, count({_LCL} + {_UCL}) AS estimates, avg(({_LCL} + {_UCL}) / 2) AS midpoint
           FROM rate_estimates GROUP BY ALL)
SELECT a.c AS combined_fips_code, a.year, a.estimates, a.midpoint, b.year AS previous_year, b.midpoint AS previous_midpoint
FROM y a LEFT JOIN y b ON b.c = a.c AND b.year =
     (SELECT max(year) FROM y e WHERE e.c = a.c AND e.year < a.year AND e.midpoint IS NOT NULL)
"""


# Shares of a state's counties for which a quantile is given.
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Size of a quantile summary: ranks are off by about 0.1 per cent; summaries of fewer values are exact.
SUMMARY_SIZE = 2000


def pooled_rates(estimates: DataFrame) -> DataFrame:
    """Rates per year for each county, each state and the nation, weighted by the precision of their estimates.

    An estimate counts if its rate and bounds are numbers and the lower bound is below the upper one. Its weight is one over
    the square of half its interval. Every area with a row in a year has a result; without estimates its rate is null.
    Rows are summed by county first, so only those sums are repeated for the three levels.
    """
    rows = typed_bounds(estimates).withColumn("value", to_double(RATE)).withColumn("half", half_width("lcl", "ucl"))
    counts = (F.abs("value") < float("inf")) & (F.col("lcl") < F.col("ucl")) & (F.col("half") < float("inf"))
    weight = F.when(counts, 1 / (F.col("half") * F.col("half")))
    counties = rows.groupBy("year", "state_fips_code", "combined_fips_code").agg(
        F.count(weight).alias("estimates"), F.sum(weight).alias("weight"), F.sum(weight * F.col("value")).alias("weighted")
    )
    county, state = F.col("combined_fips_code"), F.col("state_fips_code")
    levels = [("county", county), ("state", state), ("nation", F.lit(None).cast("string"))]
    area = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), code.alias("code")) for level, code in levels]))
    areas = counties.withColumn("area", area).groupBy("year", "area.level", "area.code")
    return areas.agg(
        F.sum("estimates").alias("estimates"),
        (F.sum("weighted") / F.sum("weight")).alias("rate"),
        (1 / F.sqrt(F.sum("weight"))).alias("half_width"),
    )


def rate_summaries(estimates: DataFrame) -> DataFrame:
    """One mergeable summary of the county rates for each state and year: ``state_fips_code``, ``year``, ``summary``."""
    rows = estimates.withColumn("value", to_double(RATE)).where(F.abs("value") < float("inf"))
    return rows.groupBy("state_fips_code", "year").agg(F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("summary"))


def quantiles_of(summaries: DataFrame, shares: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Quantiles for each state and year, and for all years of a state (``year`` null), from their summaries alone."""
    whole = summaries.groupBy("state_fips_code").agg(F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    whole = whole.select("state_fips_code", F.lit(None).cast("string").alias("year"), "summary")
    every = summaries.select("state_fips_code", "year", "summary").unionByName(whole)
    cells = [F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias("rate")) for p in shares]
    every = every.withColumn("estimates", F.kll_sketch_get_n_double("summary")).withColumn("cell", F.explode(F.array(*cells)))
    return every.select("state_fips_code", "year", "cell.p", "estimates", "cell.rate")


def state_rate_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """The county rates of each year pooled by county, state and nation."""
    return pooled_rates(read_table(spark, tables, "rate_estimates"))


def rate_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """The spread of county rates per state. The yearly summaries are written once; all results come from them."""
    summaries = rate_summaries(read_table(spark, tables, "rate_estimates"))
    return quantiles_of(write_and_reload(spark, summaries, scratch_path(spark, "rate-summaries")))


STATE_RATE_ROLLUP_SQL = f"""
WITH e AS (SELECT *, CASE WHEN {_LCL} < {_UCL} AND {_RATE} IS NOT NULL THEN 4 / pow({_UCL} - {_LCL}, 2) END AS w, {_RATE} AS r
           FROM rate_estimates),
     a AS (SELECT year, 'county' AS level, combined_fips_code AS code, w, r FROM e
           UNION ALL SELECT year, 'state', state_fips_code, w, r FROM e UNION ALL SELECT year, 'nation', NULL, w, r FROM e)
SELECT year, level, code, count(w) AS estimates, sum(w * r) / sum(w) AS rate, 1 / sqrt(sum(w)) AS half_width FROM a GROUP BY ALL
"""
