"""Operators that turn a table of documents into training data for language models."""

from hourmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
