"""Preparing documents for language-model training: filters, duplicates, tokens and packed sequences."""
