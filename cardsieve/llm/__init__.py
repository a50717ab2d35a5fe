"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators treat null text as empty, never
truncate texts, return an empty result for empty input, and ignore other columns regardless of their names. Nothing
else in the library imports this package.
"""
