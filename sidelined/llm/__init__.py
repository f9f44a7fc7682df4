"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

The rest of the library does not depend on this subpackage. See ``README.md`` in this directory for its operators.
"""
