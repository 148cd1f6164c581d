"""Preparation of text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and further columns). Rows without a ``doc_id`` cannot be addressed and are
left out of results; a NULL text counts as empty.
"""
