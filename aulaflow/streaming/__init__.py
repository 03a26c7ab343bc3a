"""Incremental and streaming jobs: daily upserts, weekly access and the
change feed as Structured Streaming queries."""
