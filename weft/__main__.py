"""Command line for the main jobs.

    python -m weft harmonize FLAT_CSV NESTED_JSON OUT [--counties North South]
    python -m weft interval-midpoint RATES_CSV [--mode noop|full|keep] [--strict]
    python -m weft catalog BOOKS_CSV OUT [--as-of 2026-07-01]
    python -m weft ingest-lines FEED_FOLDER SINK CHECKPOINT [--seconds N]
    python -m weft parse-contacts FEED_FOLDER OUT CHECKPOINT
    python -m weft generate SPECS_PARQUET NAMES_PARQUET SPEC N OUT [--seed 42] [--as-of 2026-07-01]

Every job runs on the session that ``SparkSession.builder.getOrCreate()`` returns, so cluster settings come
from ``spark-submit`` or ``spark-defaults.conf``. Intermediate files go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m weft", description="Run a weft job.")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("harmonize", help="conform a flat CSV and a nested JSON venue feed, union, write Parquet")
    p.add_argument("flat_csv")
    p.add_argument("nested_json")
    p.add_argument("out")
    p.add_argument("--counties", nargs=2, default=["North", "South"])

    p = jobs.add_parser("interval-midpoint", help="amplify estimates 61 times, type bounds, evaluate in full")
    p.add_argument("csv")
    p.add_argument("--mode", default="noop")
    p.add_argument("--strict", action="store_true")

    p = jobs.add_parser("catalog", help="type a book catalogue CSV and clean its release dates, write Parquet")
    p.add_argument("csv")
    p.add_argument("out")
    p.add_argument("--as-of", type=_date, default=dt.date.today())

    p = jobs.add_parser("ingest-lines", help="append every line of new files in a folder to a Parquet sink")
    p.add_argument("folder")
    p.add_argument("sink")
    p.add_argument("checkpoint")
    p.add_argument("--seconds", type=float, default=None, help="run this long; default: drain and stop")

    p = jobs.add_parser("parse-contacts", help="parse contact files into good and quarantined lines")
    p.add_argument("folder")
    p.add_argument("out")
    p.add_argument("checkpoint")

    p = jobs.add_parser("generate", help="generate N records of a named spec, write Parquet")
    p.add_argument("specs")
    p.add_argument("names")
    p.add_argument("spec")
    p.add_argument("n", type=int)
    p.add_argument("out")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--as-of", type=_date, default=dt.date.today())
    p.add_argument("--id-space", type=int, default=2**31 - 1)
    p.add_argument("--parent-rows", type=int, default=0, help="records of the linked spec, generated with the same options")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"weft-{args.job}").getOrCreate()

    if args.job == "harmonize":
        from weft.plans.venues import harmonize_files

        _, counts = harmonize_files(spark, args.flat_csv, args.nested_json, args.out, tuple(args.counties))
        print(f"rows: {counts}")
    elif args.job == "interval-midpoint":
        from weft.plans.estimates import run_interval_midpoint

        print(f"rows: {run_interval_midpoint(spark, args.csv, args.mode, 'raise' if args.strict else 'null')}")
    elif args.job == "catalog":
        from weft.plans.catalog import catalog_normalize_csv
        from weft.sinks.files import write_table

        write_table(catalog_normalize_csv(spark, args.csv, args.as_of), args.out)
    elif args.job == "ingest-lines":
        from weft.streaming.lines import ingest_lines

        ingest_lines(spark, args.folder, args.sink, args.checkpoint, seconds=args.seconds)
    elif args.job == "parse-contacts":
        from weft.streaming.contacts import parse_contacts_once

        parse_contacts_once(spark, args.folder, args.out, args.checkpoint)
    elif args.job == "generate":
        from weft.plans.synthetic import parent_keys
        from weft.sinks.files import write_table
        from weft.synth.records import Generator, load_spec

        spec = load_spec(spark.read.parquet(args.specs), args.spec)
        gen = Generator(spark, args.seed, args.as_of, spark.read.parquet(args.names))
        parent = parent_keys(spec, args.parent_rows, args.seed, args.id_space)
        write_table(gen.generate(spec, args.n, id_space=args.id_space, parent=parent), args.out)


if __name__ == "__main__":
    main()
