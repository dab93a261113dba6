"""Readers and writers for input tables, raw files, CSV reports and stored tables."""
