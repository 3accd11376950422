"""Readers and writers: feed pages, flat exports, the raw table, the dimension and the summary."""
