"""Operators that prepare a text corpus for language-model training.

Each module holds one operator. All take and return DataFrames, work on whole
texts, and write intermediate tables only to the session's shared folder.
"""
