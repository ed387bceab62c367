"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents, conversations or vectors, and
one job function ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
