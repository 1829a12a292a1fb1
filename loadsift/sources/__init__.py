"""Readers and parsers: stored tables, result files, error logs, uploaded summaries and exported points."""
