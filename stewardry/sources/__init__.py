"""Readers for source tables and uploaded files, and storage for results."""
