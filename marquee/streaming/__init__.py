"""Structured Streaming jobs over the ratings feed: parsing, quarantine, de-duplication, archiving,
sliding-window statistics and rankings, running totals and the merge of feed votes into the ratings table."""
