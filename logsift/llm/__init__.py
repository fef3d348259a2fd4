"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them to the
tables of a folder.  Operators over whole texts run Python over Arrow batches inside
Spark tasks; everything that compares or counts across documents is a Spark shuffle.
"""
