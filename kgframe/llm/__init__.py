"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame; ``queries`` applies
them to the tables of a dataset folder. Nothing else in the library imports this package.
"""
