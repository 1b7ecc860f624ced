"""Data sources: Parquet tables, CSV files, upload folders and message topics."""
