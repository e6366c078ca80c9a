"""Preparation of text corpora for language-model training.

Each module holds one operator over documents, web pages or embeddings as
Spark DataFrames.  Nothing else in the library imports this subpackage.
"""
