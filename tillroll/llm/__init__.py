"""Prepare a text corpus for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames. Documents have an integer `doc_id` column and a `text` column. Nothing else
in the library depends on this package.
"""
