"""Reporting tables for HIV care and mother-and-child health, built from clinic records on Spark."""

__version__ = "0.1.0"
