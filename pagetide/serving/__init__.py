"""Queries over the serving tables: lookback reports and key lookups."""
