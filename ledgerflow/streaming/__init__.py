"""Structured Streaming jobs that keep bronze, the fact and the marts current."""
