"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each module holds one operator with a general interface over
DataFrames; ``reports`` applies them to a folder of corpus tables.
"""
