"""Operators that prepare a corpus of documents for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Ids may be null or duplicated. Duplicate rows are preserved and get identical results.
- Extra columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
