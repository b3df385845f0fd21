"""Structured Streaming jobs: loading landed documents and keeping current tables up to date."""
