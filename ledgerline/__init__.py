"""Order analytics for a multi-location restaurant business on Spark.

Landed order pulls are cleaned into Silver tables and turned into customer
lifetime value, RFM segments, churn indicators, sales trends, loyalty,
location and discount metrics, with report queries, quality checks and
repeatable publishing on top.
"""

from ledgerline.session import build_session

__all__ = ["build_session"]
