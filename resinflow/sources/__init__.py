"""Scans of the raw tables and typed landing of crawled reports."""
