"""Batch jobs that read sources, apply operators and maintain stored tables. All are safe to rerun."""
