"""Preparation of text collections for language-model training.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``
and further columns) or on a table of embedding vectors.  ``queries`` applies
them to a folder of tables.
"""
