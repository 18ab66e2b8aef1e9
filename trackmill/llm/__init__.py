"""Operators for preparing LLM training data: filter, deduplicate, mix, format and tokenize.

Documents are rows with a ``text`` column, plus an integer ``doc_id`` for operators that need a unique key. Null text
is treated as empty, and text is never truncated. The rest of the library does not depend on this package.
"""
