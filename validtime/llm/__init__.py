"""Operators for preparing language-model training corpora.

Each module holds one operator that works on plain DataFrames; ``jobs`` has
the ready-made jobs over the tables ``documents``, ``pages``, ``labels`` and
``conversations`` of a data folder.
"""
