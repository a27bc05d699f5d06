"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, sharding and packing."""
