"""hrledger: employee master data from recurring HR and identity feeds, on Spark.

Loads nested HR deliveries and flat identity snapshots, gates and cleans
them, keeps load high-water marks, joins the feeds and maintains a
sparse-update type-2 history of every employee, then publishes it.
"""

__version__ = "0.1.0"
