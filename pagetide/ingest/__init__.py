"""Ingestion pipeline from the event feed through the raw and processed logs into typed tables."""
