"""Structured Streaming versions of the loads, the response de-duplication and the pull monitor.

Landed responses arrive as Parquet files in a landing folder and are read
with the file source in arrival order. Progress lives in a checkpoint under
the session's checkpoint directory, so a stopped job resumes where it left
off; every batch step is idempotent, so a replayed batch changes nothing.
"""
