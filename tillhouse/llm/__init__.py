"""Text corpus preparation for language-model training: filtering, deduplication, privacy, tokenization and output.

Nothing else in the library depends on this subpackage. Its README lists the operators and their shared conventions.
"""
