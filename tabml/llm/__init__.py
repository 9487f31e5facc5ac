"""Preparing text corpora for language-model training: filters, de-duplication, extraction, mixing.

Each module holds one operator as functions over DataFrames, and a job of
(spark, data folder) that applies it to the corpus tables.
"""
