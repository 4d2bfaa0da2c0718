"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a job
function of ``(spark, folder)`` that applies it to the tables of a folder.
"""
