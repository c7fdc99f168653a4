"""shoplens: e-commerce customer-behaviour analytics on Apache Spark.

From a shop's raw order-line and member stores it computes the daily
overview, customer profile, consumption metrics and rankings, RFM segments,
new-versus-returning breakdowns and repurchase cycles, plus searches, CSV
reports, extraction of records from saved back-office pages and incremental
refreshes.  Every operator is a DataFrame -> DataFrame transform.
"""

__version__ = "0.1.0"
