"""Preparation of text corpora for training: de-duplication, filtering, tokenising and archives.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a folder.
"""
