"""Clinic record transformations shared by several extracts and reports."""
