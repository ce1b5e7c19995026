"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or of vectors),
with its own general interface; ``jobs`` runs them over stored tables.
"""
