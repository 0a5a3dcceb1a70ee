"""Preparing text corpora for language-model training: deduplication, scoring, redaction, encoding and packing."""
