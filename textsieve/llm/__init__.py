"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. :mod:`textsieve.llm.queries` applies each
operator to the standard tables.
"""
