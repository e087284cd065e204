"""Readers: Parquet tables, shift and tip export lines, rosters and spreadsheet exports."""
