"""Preparation of text corpora for language-model training, as Spark DataFrame jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over the corpus tables of a folder with production parameters.
"""
