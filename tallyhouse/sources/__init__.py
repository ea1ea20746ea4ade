"""Readers for Parquet tables and landing files, and parsers that convert raw text into records."""
