"""Text corpus preprocessing for training: extraction, filtering, deduplication, search and packing.

Operators read ``doc_id`` and ``text`` unless documented otherwise; additional columns never cause
conflicts, regardless of their names. Nothing else in the library depends on this package.
"""
