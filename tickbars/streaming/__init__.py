"""Structured Streaming jobs over the tick log, quote landings and bar files.

Every job keeps its progress in a checkpoint folder: a stopped job restarted
with the same checkpoint resumes after the last committed micro-batch, so no
input is lost or delivered twice.  File sinks commit each micro-batch once;
sinks that maintain a current table write an idempotent per-batch changelog.
"""
