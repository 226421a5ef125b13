"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and parameters and keeps
its own general interface; ``jobs`` applies them to a folder of tables.
"""
