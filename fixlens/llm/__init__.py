"""Operators that prepare text for training language models.

Each module holds one operator that works on DataFrames of any size; ``queries``
applies them to a folder of tables.
"""
