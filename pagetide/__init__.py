"""Pagetide: ingest, serve and analyse streams of page-creation events with Spark."""

__version__ = "0.1.0"
