"""Corpus preparation for language-model training: cleaning, deduplication, packing and search."""
