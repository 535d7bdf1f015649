"""Text corpus preprocessing for language model training: scanning, deduplication and tokenization.

Nothing else in the library depends on this package.
"""
