"""Output sinks: Parquet tables with atomic, idempotent writes, and external stores."""
