"""Structured Streaming jobs over arriving votes and submissions."""
