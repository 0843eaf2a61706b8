"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface; `queries` binds
them to the tables `documents` and `pages` with production parameters.
"""
