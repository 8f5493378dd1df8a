"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this subpackage, so it can be left out of a deployment. Unless
its docstring says otherwise, an operator returns one row per input row, including duplicates,
preserves all other columns, and overwrites any input column with the same name as an output column.
"""
