"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Every row is a document, even if its ``doc_id`` is null or not unique. Repeated rows are
  treated as duplicates of each other.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

A word is a run of characters other than ASCII whitespace (space, and the control characters from
tab to carriage return). No other part of the library depends on this subpackage.
"""
