"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents and the job that runs
it over a folder of Parquet tables.
"""
