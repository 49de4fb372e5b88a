"""Jobs over the project's tables. Each public job takes ``(spark, base)``, where ``base``
is the folder holding the tables as ``<name>.parquet``, and returns a DataFrame."""
