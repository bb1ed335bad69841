"""Readers and writers for the feeds and the symbol-partitioned tables."""
