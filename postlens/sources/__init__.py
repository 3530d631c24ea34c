"""Readers: sharded post tables, caller queries and raw message streams."""
