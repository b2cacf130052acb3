"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``jobs`` has the entry points that run them
over a folder of tables.
"""
