"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations)
and the thin query that applies it to a folder of tables.
"""
