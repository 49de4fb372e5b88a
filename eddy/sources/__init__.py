"""Sources: the project's Parquet tables, files, JDBC, metastore tables and streams."""
