"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents: a text column and
whatever other columns the caller keeps. ``queries`` applies them to the stored
``documents`` table with production settings.
"""
