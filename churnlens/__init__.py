"""churnlens: customer-retention analytics for a utility's small-business customers, on Spark.

The package profiles and cleans a customer snapshot and its monthly price history, breaks churn
down by segment and cohort, derives price, consumption and tenure features, removes skew with a
fitted Yeo-Johnson transform, screens correlated columns, and trains, evaluates and tunes a
random-forest churn model. Every operation is a DataFrame function or a ``pyspark.ml`` stage, so
the work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
