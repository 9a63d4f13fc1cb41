"""Structured Streaming jobs that update tables incrementally.

Clinics enter forms weeks or months late and none may be dropped, so these jobs use no watermark.
"""
