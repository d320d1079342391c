"""cellmix: cohort and composition analytics for sample-level cell counts on Spark.

The package turns raw immune-cell counts into per-sample relative frequencies,
selects study cohorts, compares response arms and checks data quality, all as
lazy DataFrame plans. ``cellmix.plans`` holds ready-made jobs that take a
``SparkSession`` and the folder of a study store; ``cellmix.operators`` holds the
reusable DataFrame-to-DataFrame building blocks they are made of.
"""

__version__ = "0.1.0"
