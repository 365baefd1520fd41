"""Structured Streaming jobs. Each keeps its checkpoint and outputs in one folder and can resume."""
