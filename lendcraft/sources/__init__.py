"""Table readers, stream sources, CSV, JDBC, Parquet publishing and merge tables."""
