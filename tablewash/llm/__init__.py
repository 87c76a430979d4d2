"""Corpus preparation for language-model training.

Operators that score, tokenize, deduplicate, scan and pack large document tables.  Each module
holds one operator with a general ``DataFrame -> DataFrame`` interface; :mod:`jobs` applies them
to a folder of tables.
"""
