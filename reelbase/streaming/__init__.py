"""Structured Streaming versions of the feed jobs.

Landed feed files are read with Spark's file source, one file per micro-batch in
arrival order. Every job writes through a checkpointed streaming query, so a
restarted job resumes after the last committed micro-batch; sinks are written so
that replaying a micro-batch after a failure changes nothing.
"""
