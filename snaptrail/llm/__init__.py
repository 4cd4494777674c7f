"""Operators that prepare text corpora for training: tokenizing, filtering, deduplicating, extracting."""
