"""Structured Streaming intake of landed files, nested records, loaded batches and run history."""
