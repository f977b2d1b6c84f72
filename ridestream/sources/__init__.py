"""Sources and sinks: broker topics, folder-backed topics, JDBC tables, Parquet lakes."""
