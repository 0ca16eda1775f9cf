"""treeforge: binary risk classification on Spark.

Clean labelled transactions, prepare features, train gradient-boosted and
second-order boosted trees, tune them by cross-validation, export
preprocessing and trees together as one PMML 4.4 document, and score raw
tables from such documents, all as Spark jobs on the public DataFrame and
``pyspark.ml`` APIs.
"""

__version__ = "0.1.0"
