"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with a document key and a text column and
returns a DataFrame; ``playlake.llm.jobs`` applies each to a folder of tables.
Nothing else in the library imports this package.
"""
