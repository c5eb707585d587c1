"""The analyses, as lazy functions from DataFrames to DataFrames.

Nothing here reads paths, creates a session or collects rows; the job
functions in ``fundflow.jobs`` bind these plans to tables and report files.
"""
