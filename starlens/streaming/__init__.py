"""Structured Streaming views of the sales fact, kept current batch by batch."""
