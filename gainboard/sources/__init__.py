"""Readers for stored tables and landed documents, and the writable store."""
