"""Sources: stored tables, order feeds built from other tables, and topics (batch and streaming)."""
