"""Readers and writers: landed extracts, landed CSV files and stored tables."""
