"""Readers for the raw order export and stored datasets with all-or-nothing replacement."""
