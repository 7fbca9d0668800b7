"""Operators that turn a raw text corpus into training data for language models.

All operators take document DataFrames with id and text columns and follow the same conventions: null text is treated
as empty, ids may be null or duplicated, empty input produces empty output, and added columns overwrite input columns
of the same name. Other input columns never affect an operator, regardless of their names.
"""
