"""Definitions of the eight serving tables, shared by batch and streaming jobs."""
