"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, vectors or chat
messages; ``queries`` applies them to the Parquet tables of a data folder.
"""
