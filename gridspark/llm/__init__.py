"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with a bigint `doc_id` and a string `text`, and handle edge cases
consistently:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Every row is processed, and null IDs sort last.
- Other columns are ignored. Operators that add columns pass them through, except that an output
  column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
