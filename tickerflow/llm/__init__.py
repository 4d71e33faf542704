"""Operators for preparing text corpora: extraction, deduplication, scoring, tokenising and mixing."""
