"""Incrementally refresh published extracts by rebuilding only patients whose records changed."""
