"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; `queries` binds the
operators to the tables of a data folder. Nothing outside this package imports
it.
"""
