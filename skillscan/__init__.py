"""Skill-mention analytics for job-posting search results, built on Spark DataFrames.

The package lands search results, loads them into an append-only posting log,
stages the latest version of every posting, flags skill mentions from a
configurable vocabulary, checks the staged data and publishes ranked counts
and shares.  Every step is a DataFrame transformation; input and output
happen only at the edges (``sources``), so batch and streaming jobs share the
same operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
