"""Text corpus preprocessing for language model training.

All operators take a DataFrame with `doc_id` and `text` columns and handle edge cases consistently:

- Rows with a null `doc_id` are dropped, since results cannot be attributed to them.
- Rows are deduplicated by `doc_id`, keeping the one with the greatest `text` value.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of name, unless the operator requires them.
- Empty input produces an empty result with the usual schema.
"""
