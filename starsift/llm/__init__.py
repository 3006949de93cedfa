"""Text preparation for language-model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. See README.md in this folder.
"""
