"""Operators that turn a raw document corpus into training data.

Each module holds one operator with its own general interface; ``jobs``
applies them to the tables of a data folder.
"""
