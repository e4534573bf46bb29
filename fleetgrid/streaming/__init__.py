"""Structured Streaming jobs: export ingest, running dwell, store upserts,
hourly area counts, geofence alerts and running word counts.

Every job takes a streaming DataFrame (any source: files landing in a folder,
Kafka, ...), writes its results under an output folder and keeps its progress
in a checkpoint folder, so that a stopped job resumes where it stopped with no
loss and no double counting.
"""
