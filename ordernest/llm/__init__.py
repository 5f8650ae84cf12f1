"""Operators that prepare text, page and vector collections for model training.

Each module holds one operator, with a general interface over DataFrames, and
the job that applies it to the tables of a corpus folder (``documents``,
``pages``, ``embeddings``, ``benchmark``). Nothing else in the library imports
this package.
"""
