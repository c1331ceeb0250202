"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

An operator takes a frame of documents, reads the columns that its docstring names (``doc_id`` and ``text`` at
least) and ignores all others, whatever they are called. Texts are always processed whole, and bytes that are not
valid UTF-8 count as the replacement character.
"""
