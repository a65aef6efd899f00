"""Writers: delimited text, JSON, Parquet, JDBC, and full evaluation without collecting."""
