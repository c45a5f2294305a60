"""Structured Streaming jobs over arriving case files.

Every job follows one pattern: a streaming aggregation keyed by what must be
kept current (a delivered line, a delivery triple) holds its state in the
checkpointed state store; in update mode each micro-batch emits the keys it
changed, and ``foreachBatch`` writes them to a folder named after the batch
id. A batch replayed after a restart overwrites its own folder with the same
rows, so nothing is lost or counted twice, and the current table is the
latest row of every key across batch folders.
"""
