"""ordertally: a revenue ledger over streams of order events that can be revised.

Orders arrive as JSON messages on a topic; a later message for the same order id
replaces the earlier one. The library decodes those messages, keeps the latest
version of each order, maintains exact all-time order and revenue totals by
retracting superseded versions, computes per-batch gross analytics, and writes
results to topics, stores and text archives. Every operator is a Spark
DataFrame transformation, so stored history and live streams give the same
answers.
"""

__version__ = "0.1.0"
