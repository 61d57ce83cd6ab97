"""Structured Streaming jobs. Each takes a Spark session and the input data directory.

By default, a job processes all available files, stops and returns its output table. When rerun
with the same workspace, it resumes from its checkpoint. With a trigger ``interval`` such as
"1 minute", it keeps running instead.

Late data is never dropped, so there are no watermarks. The state store holds only the IDs needed
to deduplicate redelivered rows; all other state is in Parquet tables that any batch can update.
"""
