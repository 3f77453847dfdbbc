"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions; ``jobs`` applies
them to the tables of a folder. Nothing outside this subpackage imports it.
"""
