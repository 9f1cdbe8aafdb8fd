"""Preparation of text corpora for language models.

Each module holds one operator on DataFrames of documents, pages, URLs or web
archive records; `jobs` applies them to the tables of a folder.  Nothing else
in the library depends on this subpackage.
"""
