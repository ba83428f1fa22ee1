"""Order analytics on Spark.

Landed order files are typed, folded into a bronze order table, deduplicated
into silver, aggregated into per-customer gold metrics, checked by a quality
gate and segmented by k-means. Every step is a DataFrame function, so the
work is planned by Catalyst and runs wherever the session runs.

Subpackages:

* ``functions``  column expressions (text parsing, money, tiers)
* ``sources``    table access, feed typing and committed layer storage
* ``operators``  DataFrame operators (merges, dedup, ranks, metrics, checks,
                 clustering, reports)
* ``plans``      jobs over a folder of tables, one per supported query
* ``streaming``  Structured Streaming jobs over landed order files
"""

__version__ = "0.1.0"
