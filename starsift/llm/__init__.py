"""Prepare text corpora for language-model training: filter, deduplicate, score and pack.

Operators take documents with an integer `doc_id` and a `text` column. Scoring operators return only
their own columns and filtering operators return only the input columns, so additional input columns
can have any name.
"""
