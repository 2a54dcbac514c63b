"""Structured Streaming jobs: the batch rules applied continuously over growing logs."""
