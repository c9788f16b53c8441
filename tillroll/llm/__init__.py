"""Preparing text for language-model training: filtering, deduplication, search, mixing, packing and archiving."""
