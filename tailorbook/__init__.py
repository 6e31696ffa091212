"""tailorbook: reporting for a made-to-order dress shop, on Spark.

Raw store, feed and ad-export tables go in; line-level sales facts, finance and
board KPIs, merchandising rankings, refund reconciliation, marketing attribution,
customer metrics, material forecasts and data-quality audits come out.  Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
