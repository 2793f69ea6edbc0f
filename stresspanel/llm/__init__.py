"""Preparation of text corpora for language-model training.

Each module holds one operation with a general interface on DataFrames;
:mod:`stresspanel.llm.jobs` applies them to whole tables.
"""
