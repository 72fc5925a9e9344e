"""Operators for preparing language-model training text at cluster scale.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to whole tables of a folder.
"""
