"""Structured Streaming jobs that update lake tables as new data arrives."""
