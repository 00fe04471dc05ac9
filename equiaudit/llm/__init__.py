"""Operators for preparing text corpora: filtering, deduplication, mixing, tokens.

Each module holds one operator as a DataFrame-to-DataFrame function with its
own parameters; ``jobs`` applies them to the stored tables.
"""
