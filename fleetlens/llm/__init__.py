"""Operators for preparing text corpora: cleaning, deduplication, extraction, tokenising and packing."""
