"""Corpus preparation for language-model training: filters, deduplication, tokens, shards."""
