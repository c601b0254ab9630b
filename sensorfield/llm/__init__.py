"""Operators that prepare text, chat and vector tables for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to stored tables and
derives digests from their output. Nothing outside this package imports it.
"""
