"""Output sinks: Parquet tables, interchange formats and report files."""
