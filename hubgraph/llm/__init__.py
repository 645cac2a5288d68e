"""Operators that prepare text, page, chat and embedding tables as language-model training data."""
