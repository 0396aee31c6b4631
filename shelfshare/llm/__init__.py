"""Corpus preparation for language-model training: archives, filtering, deduplication, sharding and tokenization.

Document operators take a DataFrame with ``doc_id`` and ``text`` and return its rows with result
columns added. They share these guarantees:

- Other columns pass through unchanged, except that a column with the same name as a result
  column is overwritten.
- Empty input produces empty output with the same columns as for non-empty input.
- Intermediate tables are written to ``spark.checkpoint.dir``, so executor loss only causes recomputation.
- Task memory is bounded by fixed batch sizes and by the longest single text, which is never truncated.
"""
