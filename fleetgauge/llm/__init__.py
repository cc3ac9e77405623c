"""Prepare text corpora for training: filtering, deduplication, mixing, tokenization and vector search.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
