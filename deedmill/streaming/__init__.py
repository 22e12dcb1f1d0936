"""Structured Streaming jobs that update tables incrementally as new data arrives.

Corrections arrive years late, so no job sets a watermark: every result is independent of arrival
order and micro-batch boundaries. Each module exposes its stream as an unstarted writer, to run
with any trigger, and a job that processes all available data and stops. When rerun with the same
output directory, the job resumes from its checkpoint.
"""
