"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages; the
functions in :mod:`adweave.llm.queries` apply them to a folder of tables.
"""
