"""Structured Streaming jobs that incrementally update scores, tables and monitors."""
