"""Tallyhouse: a Bronze, Silver and Gold lakehouse for the posts and votes of a question-and-answer site."""

__version__ = "0.1.0"
