"""Structured Streaming jobs: the photo listing, the sync plan and daily upload counts.

Each job reads its changing table as a stream, keeps its progress in a checkpoint folder and
writes its result table below an output folder; rerunning with the same folders resumes where
the last run stopped, and a micro-batch that is replayed after a failure rewrites the same
result.
"""
