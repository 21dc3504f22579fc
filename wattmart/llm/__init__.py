"""Text corpus preprocessing for language model training.

Operators take and return DataFrames and read each document from the ``text`` column, treating
null as empty. Unless documented otherwise, they preserve all input rows, including duplicates,
and all input columns. Existing columns with the same name as an output column are overwritten,
and empty input produces empty output. Nothing else in the library depends on this package.
"""
