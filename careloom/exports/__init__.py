"""Exports: extracts filtered to a batch of sites and decoded for upload to the warehouse."""
