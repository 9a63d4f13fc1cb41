"""Clinic source tables: schemas, readers and ingestion of text dumps."""
