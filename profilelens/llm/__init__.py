"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` and handles edge cases the same way:

- Null text is treated as empty. A null language or source is treated as a distinct value.
- Rows with a null `doc_id` cannot be referenced and are dropped.
- Rows are deduplicated by `doc_id`, keeping the row that sorts last, comparing text first.
- Other columns are ignored regardless of name, and empty input produces empty output.
- Texts are always processed in full, so a task's memory use scales with its longest text.

Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
