"""Corpus preparation for language-model training: filtering, deduplication, masking and mixing."""
