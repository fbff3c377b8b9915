"""Operators for preparing language-model training text.

Every operator takes DataFrames and returns DataFrames. Inputs need only the
columns an operator names; further columns are ignored, or carried through
where the docstring says so. A NULL text counts as empty.
"""
