"""Batch jobs. Each runs one pipeline stage on its inputs and publishes an output directory."""
