"""Operators that turn a raw document table into language-model training data.

Every operator is a function of DataFrames.  Tables of documents need an id
column and a text column (``doc_id`` and ``text`` unless told otherwise);
further columns are ignored or carried along as each docstring says.
"""
