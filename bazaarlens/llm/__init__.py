"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, plus ``lang`` and ``source``
where documented. Unless its docstring says otherwise, every operator handles edge cases as follows:

- Null text is treated as an empty string. A null language or source forms its own group.
- Text is never truncated, regardless of length.
- Reports have one row per input row, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of name. Reports omit them, and functions that filter or
  replicate documents pass them through unchanged.
"""
