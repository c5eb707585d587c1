"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``queries`` and
the pipeline at the top of the repository apply them to whole tables.  Nothing
else in the library imports this package.
"""
