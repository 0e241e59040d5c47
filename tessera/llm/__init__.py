"""Operators for preparing language-model training data: cleaning, scoring, joining, mixing, packing.

Each module holds one operator with a general interface (column names and
parameters are arguments) and one report over a folder of input tables.  Nothing
else in the library imports this package.
"""
