"""Operators for preparing large text, page and embedding collections for training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
