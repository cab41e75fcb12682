"""Structured Streaming loads of the sales fact and monthly totals."""
