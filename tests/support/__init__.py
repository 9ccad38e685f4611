"""Shared test row builders, comparison helpers and brute-force reference implementations."""
