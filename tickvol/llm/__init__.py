"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents; ``jobs`` applies them to a
dataset folder with production settings. Operators read only the columns they are
told to use, so other columns, whatever their names, never clash with theirs.
"""
