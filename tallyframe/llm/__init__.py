"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame, column
names as parameters) and the query that runs it over the ``documents`` or
``embeddings`` table of a folder.  Nothing else in the package imports this one.
"""
