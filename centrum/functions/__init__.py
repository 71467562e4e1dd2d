"""Column expressions for parsing delimited fields, and the vectorised nearest-centroid kernels."""
