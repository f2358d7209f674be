"""Preparing text for language-model training: filters, duplicates, mixing, tokens."""
