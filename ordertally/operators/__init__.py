"""DataFrame operators of the ledger. Each takes and returns DataFrames and works on tables and on micro-batches."""
