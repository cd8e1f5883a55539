"""Preparation of language-model training data: quality, language, duplicates, leaks, scoring, tokens."""
