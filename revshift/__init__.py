"""revshift: explain why recurring revenue moved, on Spark.

The package turns versioned subscription history (TV, broadband, talk),
contracts, offers and account attributes into one row per account, product
and period end, compares every period with the one before, and labels the
movement. Every step is a DataFrame operator; Catalyst plans the work.

Sub-packages:

* ``sources``   -- table loading, declared schemas, sinks.
* ``functions`` -- column expressions: UTC dates, status sets, rule lists.
* ``operators`` -- reusable DataFrame operators: period grids, interval
  explode onto a grid, ranked deduplication, look-backs.
* ``plans``     -- the jobs and their single-purpose queries.
* ``streaming`` -- the streaming current-state table.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
