"""Incremental jobs built on Structured Streaming.

Each job streams from an input table's directory, processes the files added since its last run, and
stops. Its checkpoint and tables live in a dedicated directory under ``output_root/streams``, so all
jobs can share one root, and rerunning a job with the same root resumes it. Data can arrive weeks late, so
no job uses a watermark or drops late rows.
"""
