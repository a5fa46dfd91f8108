"""Operators for preparing text corpora: quality, language, toxicity, duplicates, leaks, markup, archives, tokens."""
