"""flowlens: clustering and anomaly detection over labelled connection records on Spark.

The package is organised by what a piece of code does:

* ``sources``   -- reading tables, the column descriptor, capture files, saved centroids
* ``functions`` -- reusable column expressions (label cleaning, hash draws, distances)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (dedupe, labels, splits,
  features, clustering, profiles, metrics, baselines, monitoring)
* ``plans``     -- end-to-end jobs that take ``(spark, root)`` and return a DataFrame
* ``streaming`` -- Structured Streaming jobs over the connection feed and capture files
"""

__version__ = "0.1.0"
