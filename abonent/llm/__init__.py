"""Preparing large text corpora for language-model training: dedup, encoding, packing, search."""
