"""Readers and writers: Parquet tables, tab-separated dumps, text lines, CSV reports and the feed stream."""
