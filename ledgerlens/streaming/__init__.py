"""Structured Streaming jobs over the transaction and block exports."""
