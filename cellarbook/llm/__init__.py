"""Operators that turn a text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Each operator first selects the columns
it needs, so extra input columns never collide with its internal column names.
"""
