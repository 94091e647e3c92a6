"""Operators that prepare text for training language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns. They share these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as empty.
- Texts are never split or truncated, so each text must fit in a task's memory.
- Null IDs are retained and sort after all other IDs.
- Duplicate rows are preserved, except by deduplication operators.
- Empty input produces empty output with the usual output schema.
- An input column with the same name as an output column is overwritten. No other column names are reserved.

Nothing else in the library imports this package.
"""
