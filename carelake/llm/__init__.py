"""Preparation of language-model training data on Spark.

Every module holds one operator with a general DataFrame interface, and one
``(spark, folder)`` job that applies it to the ``documents``, ``pages`` or
``conversations`` table of a folder. Nothing outside this package imports it.
"""
