"""Change-only history tables: change data capture, queries and maintenance."""
