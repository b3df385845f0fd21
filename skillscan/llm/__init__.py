"""Preparing text corpora for language-model training: quality rules, deduplication, decontamination, tokens, shards."""
