"""Structured Streaming versions of the counting and collection jobs.

Each job reads a source table as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch's output under a name derived
from the micro-batch id. A micro-batch replayed after a failure therefore
rewrites the same output from the same input: a restart neither loses nor
repeats rows.
"""
