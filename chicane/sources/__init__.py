"""Readers and writers for input tables, raw API pages, persisted tables and CSV files."""
