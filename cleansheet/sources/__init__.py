"""Readers for the two source formats: one large Parquet extract, or many spreadsheet files."""
