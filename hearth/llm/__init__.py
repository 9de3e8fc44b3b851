"""Operators that prepare text corpora for language-model training.

Each module holds one operator and, beside it, the job that applies it to the
``documents`` or ``conversations`` table of a folder.
"""
