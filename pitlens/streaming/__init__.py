"""Structured Streaming jobs and the runner that supervises them."""
