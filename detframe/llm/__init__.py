"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames.
``jobs`` applies them to a folder of tables.
"""
