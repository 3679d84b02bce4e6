"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents and the job that
applies it to ``<data_dir>/documents.parquet``. Nothing outside this package
imports it.
"""
