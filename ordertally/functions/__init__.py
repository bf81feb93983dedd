"""Column-level helpers: time arithmetic in UTC, wire-format parsing and encoding."""
