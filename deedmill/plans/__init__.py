"""Batch jobs by domain. Each module holds DataFrame transformations and the jobs that run them."""
