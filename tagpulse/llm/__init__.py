"""Preparation of training text: language, duplicates, contamination, quality, tokens, archives, mixing."""
