"""Readers for exports and data directories, and writers for job results."""
