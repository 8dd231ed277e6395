"""starline: a sales star schema built from raw order-management tables on Spark.

The package turns twelve dirty source tables (POs, PO lines, releases, prices,
shipments, parts, addresses and lookups) into five dimensions and a sales-release
fact, and publishes them as fully replaced tables.

* ``starline.functions``: safe casts of dirty text keys and quantities, labels, measures.
* ``starline.operators``: key joins on dirty keys, interval (period) joins, skew
  handling, distinct and ordering.
* ``starline.sources``: catalog discovery and binding, Parquet folders, stored tables.
* ``starline.plans``: the dimension and fact builders, the refresh flows, audits and jobs.
"""

__version__ = "0.1.0"
