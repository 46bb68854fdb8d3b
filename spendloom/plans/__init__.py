"""Batch pipelines for ingestion, data layers, the star schema, audits and reports."""
