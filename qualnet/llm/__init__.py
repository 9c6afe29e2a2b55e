"""Preparing text corpora for language models: one module per operator.

Operators take DataFrames and return DataFrames. Text work that Spark's own
expressions cannot express runs in numpy over Arrow batches inside tasks;
counting, joining and grouping are Spark's.
"""
