"""Structured Streaming jobs over arriving form responses and votes."""
