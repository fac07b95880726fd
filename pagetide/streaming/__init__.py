"""Structured Streaming jobs over the processed log. Each resumes from its own checkpoint."""
