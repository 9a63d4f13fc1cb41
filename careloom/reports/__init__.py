"""Routine reports: monthly facility indicators, per-patient period snapshots and the calendar."""
