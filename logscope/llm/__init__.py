"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to whole tables.
"""
