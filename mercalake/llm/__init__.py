"""Preparation of training text for language models: archives, filters, deduplication, packing."""
