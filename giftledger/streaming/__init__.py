"""Structured Streaming jobs: the delivery feed and incremental workbook pickup."""
