"""Wardlight: preparation, training, scoring and evaluation of emergency triage models on Spark."""

__version__ = "0.1.0"
