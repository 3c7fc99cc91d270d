"""Operators that turn a corpus of documents into training data for language models.

A corpus has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents
otherwise, null text is treated as empty, each input row produces one output row even if its id is
null or duplicated, other columns are ignored regardless of name, and empty input produces an
empty result.

Nothing else in the library imports this package.
"""
