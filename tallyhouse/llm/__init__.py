"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, every row is a document even if its id is null or duplicated, extra columns are ignored or
passed through unchanged regardless of their names, and empty input produces empty output.

Each task processes a few megabytes of text at a time, or a single document if that is larger.
"""
