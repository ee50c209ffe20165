"""Operators for preparing text corpora: packing, filtering, de-duplication, scoring, extraction."""
