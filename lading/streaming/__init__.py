"""Structured Streaming jobs: running counts, directory tails, atomic publishing,
independent subscribers and a continuous retry router.

Every job takes a checkpoint folder.  Restarting on the same checkpoint resumes where the
last committed micro-batch ended, and every sink either commits through Spark's file-sink
log or overwrites the folder of its own ``batch_id``, so a replayed batch is never
written twice.
"""
