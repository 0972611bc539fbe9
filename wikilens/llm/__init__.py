"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``jobs`` has the entry points
that read a folder of exports. Nothing else in the library imports this package.
"""
