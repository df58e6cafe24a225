"""Preparation of text collections for training language models.

Each module holds one operator on a DataFrame of documents, pages, vectors
or conversations, with a function of (spark, folder) that applies it to a
whole table.
"""
