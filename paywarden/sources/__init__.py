"""Data sources and sinks: Parquet tables, CSV deliveries, databases and the model store."""
