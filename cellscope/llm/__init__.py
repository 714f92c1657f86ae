"""Preparing text for language-model training: filtering, deduplication, archives, tokens and packing."""
