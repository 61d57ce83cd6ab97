"""Readers and writers: input tables, CSV files, the corpus catalog, upserted tables and models."""
