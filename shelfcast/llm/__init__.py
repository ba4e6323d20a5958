"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this subpackage. `queries` applies each operator to a directory of
tables. See this package's README for a description of the methods.
"""
