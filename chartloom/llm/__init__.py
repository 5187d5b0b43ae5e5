"""Operators for preparing language model training data from a large text corpus.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and, for some
operators, a ``source``. Unless its docstring says otherwise, each operator follows these rules:

- A null text is treated as empty, and texts are never truncated.
- Every input row produces one output row, including duplicates and rows with a null id.
- A null source is treated as a regular source value. Null ids sort last.
- An empty input produces an empty result with the usual schema.
- Extra input columns never affect the result. Operators that add columns to their input overwrite
  existing columns of the same name; the others return only their own columns.

Nothing else in the library depends on this package.
"""
