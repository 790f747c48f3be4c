"""Table sources and sinks: Parquet tables, CSV exports and atomic output commits."""
