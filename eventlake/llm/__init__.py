"""Preparation of text corpora for language-model training: language identification, duplicate removal,
main-text extraction, quality rules, mixing, packing and nearest-vector search.

Every operator takes DataFrames and returns DataFrames. Nothing else in ``eventlake`` imports this package.
"""
