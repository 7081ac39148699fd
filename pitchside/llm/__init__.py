"""Operators for preparing text corpora: deduplication, filtering, archives, counting and packing."""
