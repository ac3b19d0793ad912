"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Every operator processes texts without
truncation, treats null text as empty and returns an empty result for an empty table.
"""
