"""Structured Streaming jobs of the ledger; each micro-batch is handled with the table operators."""
