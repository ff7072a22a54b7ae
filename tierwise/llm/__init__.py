"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with the columns ``doc_id``,
``text``, ``lang`` and ``source`` (or ``page_id`` and ``url``); ``jobs`` applies
them to the tables of a data folder.
"""
