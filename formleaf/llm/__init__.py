"""Prepare a text corpus for training language models.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that
annotate rows preserve all other columns, and an added column replaces any input column of the
same name. Nothing outside this subpackage depends on it.
"""
