"""Text preprocessing for language model training: filtering, deduplication, masking, tokenization and packing.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Row-level operators treat duplicate rows and rows with a null id like any other row.
- Operators that compare documents identify them by id. They drop rows with a null id and deduplicate
  by id, keeping the row whose text sorts last.
- Other columns never affect the result. Added columns overwrite existing columns of the same name.
"""
