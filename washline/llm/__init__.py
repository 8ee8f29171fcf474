"""Prepare training data from a corpus: extraction, filtering, deduplication, scanning, mixing and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column (``html`` for pages), and
follows the same conventions:

- Null text is treated as an empty string, invalid UTF-8 bytes are decoded as U+FFFD, and input is never truncated.
- A null ``doc_id`` sorts last. Duplicate IDs and rows are allowed; each operator documents how it handles them.
- Empty input produces an empty result with the usual schema.
- Added columns overwrite existing columns with the same name; all other columns are left unchanged.

Nothing else in the library imports this package.
"""
