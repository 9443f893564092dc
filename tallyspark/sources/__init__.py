"""Readers: raw delimited lines, typed datasets and the manifest."""
