"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with the columns it names (``doc_id`` and
``text`` for most), ignores all others, and returns a DataFrame.  The job
functions in ``queries`` apply them to the tables of a data folder.
"""
