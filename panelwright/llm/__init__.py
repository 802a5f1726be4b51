"""Operators that prepare text for language-model training.

Each module holds one operator on a table of documents (or web pages) and the
jobs ``(spark, folder) -> DataFrame`` that apply it to whole tables.
"""
