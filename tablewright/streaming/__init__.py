"""Structured Streaming jobs that incrementally update scores, monitors and alerts."""
