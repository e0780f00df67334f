"""Dashboard summaries built from the feeds and the attributed reports."""

__all__ = []
