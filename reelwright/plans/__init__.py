"""Batch jobs.

A job is a function ``job(spark, source_dir, ...)`` that returns its result or report as a
DataFrame. Jobs that persist tables take a ``target_dir``; without one they use a new directory
under the session's checkpoint directory. The files in ``sql`` express the same results in plain SQL.
"""
