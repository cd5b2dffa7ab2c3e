"""Default arguments shared by several jobs. Timestamps are in UTC."""

PAGE_SIZE = 50

# Default start times for incremental jobs: one for a routine catch-up and one for a longer backfill.
RECENT_SINCE = "2024-12-01 00:00:00"
BACKFILL_SINCE = "2024-07-01 00:00:00"

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14
