"""Structured Streaming jobs over review and calendar files arriving in batches."""
