"""Structured Streaming jobs over the sale-request feed."""
