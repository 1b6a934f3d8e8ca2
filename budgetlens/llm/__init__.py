"""Corpus preparation for language-model training: one Spark operator per module."""
