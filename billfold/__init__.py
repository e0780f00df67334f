"""Billfold turns publishers' advertising billing exports into attributed revenue reports."""

__version__ = "0.1.0"
