"""Shared test helpers, handwritten test data and plain Python reference implementations."""
