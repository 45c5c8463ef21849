"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and ``queries`` applies them to stored tables.
Operators read only their documented columns (``doc_id``, ``text`` and so on) and ignore all others,
regardless of name. Nothing else in the library depends on this package.
"""
