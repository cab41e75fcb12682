"""Whole jobs and query entry points over a folder of raw extracts."""
