"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with a long ``doc_id`` and a string ``text``. Other columns
may have any name. An operator that adds a column replaces an input column of the same name, and one
that filters returns its input's columns unchanged. A text can have any length that fits in a task's
memory. Nothing else in the library depends on this package.
"""
