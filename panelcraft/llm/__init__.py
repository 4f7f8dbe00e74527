"""Operators that prepare text for training language models.

Each module holds one operator; ``jobs`` applies them to the text tables.
"""
