"""DataFrame -> DataFrame operators over posts, lookups and messages."""
