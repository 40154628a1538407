"""Data sources and sinks: Parquet exports, the event store, scratch space and databases."""
