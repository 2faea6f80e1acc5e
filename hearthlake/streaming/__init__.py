"""Incremental streaming jobs that process new files in a landing folder, then stop.

Captures can arrive weeks late and must still be processed, so there are no watermarks. State is
stored in partitioned tables instead, and a batch rewrites only the dates it affects. Batch
processing is idempotent, which makes Spark's replay after a failure effectively exactly-once.
"""
