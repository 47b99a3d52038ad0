"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a `text` column (plus `doc_id` for cross-document
operations) and returns every input row with result columns added. All operators follow these conventions:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Other columns pass through unchanged, including nulls. A result column overwrites an input column of the same name.
- Rows with the same id and text are treated as one document and get the same result. Rows that share only the id
  are distinct documents. Null ids sort last.
- An empty input produces an empty result with the usual schema.
- The input may be scanned more than once, so it should be a table or a deterministic view of one.
"""
