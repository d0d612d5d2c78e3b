"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents or transcripts, plus a
function of ``(spark, folder)`` that applies it to the tables of a folder with
production parameters.
"""
