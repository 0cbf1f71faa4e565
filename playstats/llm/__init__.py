"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames; ``queries`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables under a folder.
"""
