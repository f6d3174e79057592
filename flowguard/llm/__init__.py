"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, and empty input produces empty output.
- Row-wise operators preserve every row and column. Their output columns overwrite existing
  columns of the same name.
- Cross-document operators read only ``doc_id`` and ``text``. They drop rows with a null id and
  deduplicate by id, keeping the row with the greatest text. When full rows are returned, remaining
  ties are broken by the greatest value of the other columns, compared as JSON.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns
that executor's tasks.
"""
