"""Output storage: versioned Parquet tables, saved models, relational tables and scratch space."""
