"""Preparing document collections for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to a folder that holds the tables ``documents`` and ``benchmark``.
"""
