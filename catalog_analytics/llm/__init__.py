"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of one folder. Nothing outside this package imports it.
"""
