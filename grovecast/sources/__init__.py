"""Sources and sinks: Parquet tables, CSV files, raw text lines and quarantine tables."""
