"""Operators that prepare a text corpus for training a language model.

Each takes and returns DataFrames. `queries` applies them to a folder of tables with production
parameters. Nothing else in the library depends on this package.
"""
