"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies the
operators with production settings to a folder holding a ``documents`` table.
"""
