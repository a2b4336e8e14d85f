"""Batch jobs. Each ``run_*`` function takes a session and a folder of tables."""
