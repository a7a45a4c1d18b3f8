"""Structured Streaming jobs: file and topic sources, stateless scoring and keyed upserts.

Every query takes an explicit checkpoint location, so a restart resumes from
the recorded source offsets and files: nothing is lost or read twice.  Batch
writes inside ``foreachBatch`` replace the partition of their own batch id,
so a retried micro-batch leaves no duplicate.
"""
