"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package. Unless documented otherwise:

- Operators read only the columns they specify, so other columns may have any name.
- Null text is treated as an empty string, and input text is never truncated.
- Rows with a null id are ignored. Rows that share an id are deduplicated, keeping the text that sorts last.
- Empty input produces an empty result with the usual schema.
"""
