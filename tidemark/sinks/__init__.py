"""Outputs: per-micro-batch tables and rolling text files."""
