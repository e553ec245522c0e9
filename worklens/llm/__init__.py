"""Operators for preparing language-model training data: scanning, filtering, de-duplication,
tokenising, scoring and writing of text corpora. Nothing else in the library imports this package.
"""
