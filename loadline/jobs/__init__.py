"""Batch jobs that write to an output directory and can be rerun after an interruption."""
