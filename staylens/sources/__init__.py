"""Readers and writers for the snapshot's tables and derived results."""
