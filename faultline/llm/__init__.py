"""Operators that prepare text for training language models.

Each module takes a DataFrame of documents (an identifier and a text column, with any
other columns beside them) and returns a DataFrame.  ``queries`` applies each operator to
the tables under a folder.
"""
