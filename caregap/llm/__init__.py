"""Preparing text corpora for language-model training: filters, deduplication, search, packing and formats."""
