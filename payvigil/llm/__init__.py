"""Operators that prepare a text corpus for training language models.

Most take `docs`, a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, text is never truncated, and empty input produces an empty result.
- Reports have one row per input row, so duplicate rows produce duplicate results. A null `doc_id` is preserved and
  sorts last; different texts with the same `doc_id` are treated as separate documents.
- Other columns are ignored by reports and passed through by filters, regardless of their names.
"""
