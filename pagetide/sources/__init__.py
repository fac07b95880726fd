"""Event sources: input tables, message logs and message formats."""
