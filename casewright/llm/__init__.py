"""Operators that turn a table of documents into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column; mixing also reads ``source``.
The following rules apply to every operator, in addition to those in its own docstring.

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Operators that add columns overwrite input columns with the same names and preserve all others.
  Operators that return a report ignore the columns they do not read.
- Empty input produces an empty result with the usual schema.
- Lineage is truncated only by writing tables to shared storage, so losing an executor is safe.
"""
