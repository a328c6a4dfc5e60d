"""Corpus preprocessing for language model training: filtering, deduplication and token files.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- the output has one row per input row, including duplicate rows and rows with null ids;
- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- texts are never truncated, regardless of length;
- extra columns are ignored regardless of name, and empty input produces empty output.
"""
