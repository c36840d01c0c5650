"""Prepare text corpora for language model training.

Every operator takes and returns DataFrames. Unless documented otherwise, it returns one row per
input row (including duplicates), treats null text as an empty string, passes other columns through,
and overwrites any input column that shares a name with an output column. Empty input produces empty
output. `queries` applies each operator to a directory of corpus tables.
"""
