"""Preparing text for training language models: filters, deduplication, mixing and formatting.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a data folder.
"""
