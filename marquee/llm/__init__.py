"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames and a
small job function of ``(spark, folder)`` that applies it to the tables in a
folder.  Nothing else in the library imports this package.
"""
