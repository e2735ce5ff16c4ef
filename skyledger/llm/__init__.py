"""Text corpus preparation for language model training: filtering, deduplication, search and mixing.

Nothing else in the library depends on this package. See its README for an overview.
"""
