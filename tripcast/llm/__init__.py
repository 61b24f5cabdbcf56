"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing outside this subpackage imports it.
"""
