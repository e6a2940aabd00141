"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, operators read the columns ``doc_id`` (an integer) and ``text``, and words are
delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""
