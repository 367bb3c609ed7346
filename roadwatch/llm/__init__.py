"""Preparing text corpora for training: filters, deduplication, packing, token files, search."""
