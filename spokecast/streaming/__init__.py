"""Structured Streaming applications. Each one starts and returns a streaming query."""
