"""Operators that prepare a text corpus for training language models.

They take document DataFrames with ``doc_id`` and ``text`` columns. ``jobs`` runs each on a directory of tables, and
``stages`` wraps some of them as pipeline stages. Nothing else in the library depends on this package.
"""
