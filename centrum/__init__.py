"""centrum: centroid clustering (Lloyd's k-means) of large delimited tables on Spark.

The library reads raw comma-separated lines or typed vectors, builds feature
points from chosen positions, drops incomplete rows, seeds centroids, refines
them round by round, labels every usable row with its nearest centroid and
saves both the labeled data and a reusable model.  Around that core it offers
quality reports, validation of stored models and job requests, and
Structured Streaming jobs that label or summarise files as they land.

Sub-packages:

* ``functions`` - column expressions (number grammar, field parsing) and the
  vectorised nearest-centroid kernels.
* ``sources`` - readers and writers: tables, delimited lines, centroid sets,
  saved models, labeled text output.
* ``operators`` - DataFrame operators: feature selection, sampling, assignment,
  centroid update, the Lloyd loop, seeding, quality measures.
* ``plans`` - whole jobs over the input tables, each ``fn(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

import sys

from pyspark import cloudpickle

# Task-side functions (Arrow kernels, grouped-map functions) are shipped with
# their closures, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from centrum.operators.model import CentroidModel, FitResult

__all__ = ["CentroidModel", "FitResult"]
