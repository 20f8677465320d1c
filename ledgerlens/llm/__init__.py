"""Corpus preparation for language-model training data: each module holds one operation."""
