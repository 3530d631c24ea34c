"""Writers: run-partitioned output tables, month rebuilds and the message topic."""
