"""Batch jobs that read from input paths and write tables to an output directory."""
