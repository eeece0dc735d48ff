"""Preparing text for language-model training: scoring, cleaning, de-duplication and mixing.

Every operator takes a DataFrame of texts and returns a DataFrame; only the
columns it names are read, so extra columns never clash.
"""
