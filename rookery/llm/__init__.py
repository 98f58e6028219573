"""Prepare text as training data for language models.

The operators take DataFrames and parameters; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.

All operators handle edge cases as follows, and document any additional rules in their docstrings:

* Null text is treated as an empty string, and text is never truncated.
* A document is identified by its id and text together. Either may be duplicated or null.
* Empty input produces an empty result, and a model fitted on empty data can still score.
* Only the columns specified by the caller are read. Operators that add a column overwrite any
  existing column of the same name; operators that filter pass all columns through unchanged.
"""
