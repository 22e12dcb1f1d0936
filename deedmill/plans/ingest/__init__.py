"""Ingestion of fetched export files into typed tables, and the refresh that orchestrates it."""
