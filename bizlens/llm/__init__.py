"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and plain parameters; ``jobs`` holds the ready-made runs
over a data folder."""
