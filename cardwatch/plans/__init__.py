"""Whole jobs: each reads named tables below a base folder and returns a DataFrame."""
