"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` (an integer) and `text`. Ids may be duplicated or
null. When an operator adds result columns to its input, they overwrite input columns of the same
name; no other column names are reserved.
"""
