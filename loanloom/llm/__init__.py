"""Prepare text corpora for language model training.

The operators take DataFrames; ``plans`` runs each of them on a directory of tables. Document
tables have ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""
