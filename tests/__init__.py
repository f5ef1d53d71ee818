"""Tests for the stallwise library."""
