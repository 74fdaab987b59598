"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator, and ``jobs`` applies them to the corpus tables. Nothing else in the library
depends on this package.

All operators follow these conventions, in addition to those they document themselves:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Rows are identified by the composite key of id and text.
- Empty input produces an empty result with the usual schema.
- Other input columns are never inspected. When passed through, they are overwritten by output columns of the same name.
"""
