"""Sources and sinks: Parquet tables, a versioned table store, and workbook decoding."""
