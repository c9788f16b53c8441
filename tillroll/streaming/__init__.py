"""Structured Streaming jobs over workbooks arriving in an inbox folder (one file per delivery)."""
