"""Data quality audits for invalid, missing and duplicate records, with suggested fixes."""
