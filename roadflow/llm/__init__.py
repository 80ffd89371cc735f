"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame of *documents* with ``doc_id`` and ``text`` columns. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and texts are never truncated.
- Ids need not be unique. Where order matters, null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns are allowed. An operator that passes its input columns through overwrites any that
  share a name with one of its output columns.

Intermediate tables are checkpointed to ``spark.checkpoint.dir``, so losing an executor recomputes
at most the current step. The rest of the library does not depend on this package.
"""
