"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the corpus tables with production parameters.
"""
