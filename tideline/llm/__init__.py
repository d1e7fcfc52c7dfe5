"""Preparation of text corpora for language-model training.

Each module holds one operator as a plain DataFrame function; ``jobs`` applies the
operators to the tables of a folder.
"""
