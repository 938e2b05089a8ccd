"""Data sources and sinks: Parquet feeds, stored tables, databases and topics."""
