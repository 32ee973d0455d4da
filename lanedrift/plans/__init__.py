"""Composed jobs: each function reads the tables under a base folder and returns a DataFrame."""
