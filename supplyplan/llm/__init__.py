"""Corpus preparation for language-model training: filters, deduplication, encoding and packing.

Each module holds one operator from DataFrame to DataFrame; ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
