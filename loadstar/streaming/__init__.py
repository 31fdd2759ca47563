"""Structured Streaming jobs: de-duplicated ingest, running reports, late-event audit.

Every job keeps its progress in a checkpoint folder, so a stopped job started
again with the same folders resumes where it stopped without losing or
double-counting events.
"""
