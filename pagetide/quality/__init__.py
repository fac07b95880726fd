"""Data quality audits for the serving tables: excluded, duplicate, late, missing and misparsed records."""
