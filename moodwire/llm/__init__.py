"""Text corpus preparation for language-model training: extraction, filtering, deduplication,
tokenization, sharding and archiving. Nothing else in the library depends on this package.
"""
