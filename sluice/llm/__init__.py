"""Preparing text corpora for language-model training: filtering,
deduplication, extraction, tokenizing, packing and sharding at scale."""
