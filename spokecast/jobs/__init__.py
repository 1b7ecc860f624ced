"""Batch jobs. Each job takes input data and storage locations, and writes its results."""
