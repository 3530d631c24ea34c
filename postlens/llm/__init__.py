"""Preparing text corpora for language-model training.

Every operator is a function over DataFrames; ``queries`` applies them to the
tables of one folder.  Nothing else in the library imports this package.
"""
