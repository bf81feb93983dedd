"""Sinks: topics, text archives and the versioned current-order store."""
