"""Corpus preprocessing for language-model training: filtering, deduplication, scoring, tokenization and packing.

Nothing else in the library depends on this package.
"""
