"""Operators for preparing text corpora: deduplication, filtering, tokenizing, formatting and archives."""
