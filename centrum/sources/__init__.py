"""Readers and writers: input tables, text lines, centroid sets and saved models, output paths."""
