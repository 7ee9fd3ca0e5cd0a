"""Prepare a text corpus for language-model training: score, filter, deduplicate, mix, encode.

Each module defines one DataFrame operator, and ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
