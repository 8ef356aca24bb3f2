"""Preparation of text corpora for training: one module per operation.

Each module works on DataFrames of documents, pages or vectors and has a
general function plus a job of the form ``job(spark, base_dir)`` that reads
its table from a folder. Nothing else in the library imports this subpackage.
"""
