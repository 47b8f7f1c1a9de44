"""Batch jobs that write tables and reports to an output directory."""
