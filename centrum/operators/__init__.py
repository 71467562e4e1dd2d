"""DataFrame operators: feature selection, sampling, assignment, centroid update, the Lloyd loop,
labeled output and quality measures."""
