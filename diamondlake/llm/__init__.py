"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents or embeddings:
duplicate removal at several grains, secret, licence and toxicity scans,
source mixing and tokenisation. ``jobs`` applies them to whole tables.
"""
