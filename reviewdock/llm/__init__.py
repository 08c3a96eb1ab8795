"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. They read only the
columns they specify, so extra input columns cannot cause name collisions. Unless documented
otherwise, an operator returns one row per input row (including duplicates and null IDs), treats
null text as an empty string, and returns no rows for empty input.

Intermediate results are written under `spark.checkpoint.dir`, so jobs tolerate executor loss. The
rest of the library does not import this package.
"""
