"""Operators that turn crawled text into training data for language models.

Unless documented otherwise, they read only ``doc_id`` and ``text`` from the input DataFrame, so
additional columns can have any name. Null text is always treated as an empty string.
"""
