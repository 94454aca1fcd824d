"""Readers and writers: the Parquet catalog tables and CSV exports."""
