"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and, at its end,
the report that applies it to the stored tables.
"""
