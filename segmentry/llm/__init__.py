"""Operators that turn a raw text corpus into training data for language models.

Inputs need an integer ``doc_id`` column and a ``text`` column. ``queries`` applies each operator to
a directory of source tables. Nothing else in the library depends on this package.
"""
