"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames; ``jobs`` applies them
to the named tables of a data folder. Nothing else in the library imports this subpackage.
"""
