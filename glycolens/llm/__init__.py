"""Corpus preparation for language-model training, over a ``documents`` table."""
