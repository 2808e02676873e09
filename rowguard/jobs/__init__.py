"""Batch jobs that load and protect schemas, merge incoming files and export extracts."""
