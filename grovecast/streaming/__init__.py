"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Each job owns a ``job_dir`` on shared storage for its checkpoint, tables and models. Restarting with
the same directory resumes from the checkpoint. Rows are never dropped for arriving late.
"""
