"""End-to-end plans: each function reads a folder of tables and returns one result DataFrame."""
