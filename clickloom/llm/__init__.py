"""Corpus preparation for language-model training: filtering, deduplication, privacy, mixing and tokenization."""
