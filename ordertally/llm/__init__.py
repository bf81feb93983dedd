"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the stored tables. Text work runs in Arrow batches inside
Spark tasks, and every join, grouping and shuffle is done by Spark.
"""
