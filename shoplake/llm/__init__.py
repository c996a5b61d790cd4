"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to whole tables. Nothing else in the library imports
this package.
"""
