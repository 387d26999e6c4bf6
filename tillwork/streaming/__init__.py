"""Structured Streaming jobs that process files arriving in an input directory.

Events can arrive days late and must not be dropped, so there are no watermarks and state is kept
indefinitely in RocksDB. State is always built by aggregation, so rows for a hot key are partially
aggregated before the shuffle.
"""
