"""Storage layer: published Parquet tables, the run log and shared scratch space.

Nothing in this package overwrites or deletes a file.
"""
