"""Operators that prepare a text corpus for language-model training.

All operators take a DataFrame with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A null ``doc_id`` sorts last. Rows with the same id are distinguished by their text.
- Empty input produces an empty result with the usual schema.
- Other columns may be nullable and have any name. Operators that return them pass them through unchanged,
  except that output columns overwrite input columns of the same name.

Each operator documents how it handles ties and duplicate rows. Intermediate results are written under
``spark.checkpoint.dir``, so losing an executor only requires rerunning its own tasks.
"""
