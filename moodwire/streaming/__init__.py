"""Structured Streaming jobs.

No job uses a watermark, because all-time top posts, backfills and redeliveries can arrive
arbitrarily late and would be dropped. State is either inherently small, stored in RocksDB, or
persisted in a table from which each micro-batch reads only the affected days.
"""
