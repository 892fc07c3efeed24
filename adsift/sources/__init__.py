"""Readers: stored tables, and the raw files of customer drops."""
