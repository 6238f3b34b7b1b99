"""Corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore other
columns unless documented otherwise. Null text is treated as empty, and text is never truncated.
Nothing else in the library depends on this package.
"""
