"""Data sources and sinks: CSV files, lakehouse tables and scratch directories."""
