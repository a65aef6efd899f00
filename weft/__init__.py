"""weft: ingest, conform and generate tabular data with PySpark.

Subpackages: ``functions`` (column expressions), ``sources`` and ``sinks`` (files, tables, JDBC),
``operators`` (projections, unions, summaries, user functions), ``synth`` (synthetic records),
``streaming`` (file-feed streams) and ``plans`` (end-to-end jobs). See the README for an overview.
"""
