"""Shared utilities for the corpus operators: word splitting, packed shuffles, file I/O and intermediate tables."""
