"""Reusable DataFrame operators: dedup, cleaning, statistics, distributions."""
