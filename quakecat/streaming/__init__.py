"""Structured Streaming jobs over logged feed responses."""
