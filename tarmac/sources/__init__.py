"""Schemas, readers and writers of the pages, landing, raw and mart tables."""
