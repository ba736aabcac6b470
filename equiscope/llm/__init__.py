"""Operators that prepare text corpora for training language models.

Each module holds one operator. They take a DataFrame of documents, read
only the columns that they name (so other columns may have any names), and
cover whole texts and all rows.
"""
