"""Data sources and sinks: Parquet, CSV, JDBC, Kafka and the table store."""
