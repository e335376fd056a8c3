"""Structured Streaming jobs over the event log read as a stream of files.

Every job checkpoints its progress, so a stop and restart at any point
neither loses nor repeats input. Append-only results (the city-tagged layer,
contact edges) use the file sink, which commits each micro-batch exactly once.
Results that are updated in place (the kept copy of each message, each
user's last position, daily zone counts) are merged per micro-batch into
Parquet tables partitioned by a key bucket; a merge only rewrites the
buckets its keys fall in, and replaying a micro-batch gives the same table.
"""
