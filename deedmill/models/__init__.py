"""Prediction and scoring models for property records. Training uses Spark MLlib."""
