"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters, and the job that applies it to a
folder of tables.  Operators read only the columns they name, so any other column of the
input is ignored or, where rows are filtered, passed through untouched.
"""
