"""Operators for preparing language-model training text.

Each module holds one operator with its own interface on DataFrames, and a
query function of ``(spark, folder)`` that applies it to the tables stored in
a folder.
"""
