"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface (any DataFrame, column
names and thresholds as arguments) and one function of ``(spark, folder)`` that
applies it to a folder of corpus tables.
"""
