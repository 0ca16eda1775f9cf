"""Structured Streaming jobs: label cleaning, running label counts, scoring.

Every job keeps its progress in a checkpoint under the shared folder and
writes each micro-batch with ``foreachBatch`` into a partition named by the
batch id, replacing that partition.  A batch replayed after a failure or a
restart therefore overwrites its own earlier output: nothing is lost and
nothing is written twice.
"""
