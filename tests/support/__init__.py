"""Shared test helpers: synthetic tables, assertions and brute-force reference implementations of the jobs."""
