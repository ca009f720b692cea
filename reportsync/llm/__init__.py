"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text``; some also read ``lang`` or
``source``. Operators that return documents pass through all other columns, regardless of name, and overwrite
any input column that shares a name with an output column. Empty input produces empty output.
"""
