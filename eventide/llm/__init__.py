"""Operators that turn a raw text corpus into training data.

Each module holds one operator: functions from DataFrame to DataFrame with the
columns to use as arguments, and one query that applies it to a whole table of
a tables folder.
"""
