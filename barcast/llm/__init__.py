"""Operators that turn a text corpus into language-model training data.

They take a DataFrame of documents with ``doc_id`` and ``text``, and share these conventions:

- Null text is treated as an empty string.
- IDs may be null or duplicated. Each row is a separate document, and null IDs sort last.
- Other columns never affect a score. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are processed whole, so a task's memory usage is proportional to its longest text.
"""
