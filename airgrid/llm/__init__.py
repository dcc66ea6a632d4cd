"""Operators that turn a raw document collection into training data.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing else in the library imports this package.
"""
