"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames (documents, vectors or
pages); ``queries`` applies them to a folder of tables.
"""
