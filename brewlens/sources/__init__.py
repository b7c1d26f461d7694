"""Readers for the review tables and the raw export archives."""

from brewlens.sources.tables import clean_reviews, read_archives, read_feed, read_reviews

__all__ = ["clean_reviews", "read_archives", "read_feed", "read_reviews"]
