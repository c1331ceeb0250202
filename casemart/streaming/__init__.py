"""Structured Streaming jobs.

Each job reads files as they arrive in a folder and stores its checkpoint and tables in ``out_dir``. Restarting
with the same ``out_dir`` resumes from the checkpoint. Each micro-batch is written under its batch ID, so
replaying one after a failure neither loses nor duplicates rows. No job drops late-arriving data.
"""
