"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and a null ``doc_id`` is passed through like any other id.
- Texts are processed whole. A task holds a few megabytes of text at a time, or one longer text.
- Reports return one row per input row, including duplicates, and no rows for empty input.
- Reports ignore all other columns, regardless of name. Filters preserve them unchanged.
"""
