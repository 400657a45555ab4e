"""Continuous versions of the landing and current-state jobs."""
