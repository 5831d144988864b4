"""claimstream: change data capture and insurance-claims analytics on Spark.

Layers:

* bronze  - folds insert/update/delete change records into current-state tables
  (``claimstream.operators.cdc``, ``claimstream.plans.bronze``,
  ``claimstream.streaming.ingest``);
* silver  - renames, types and cleans the bronze tables and keeps them current
  from a row-level change feed (``claimstream.operators.cleaning``,
  ``claimstream.plans.silver``, ``claimstream.streaming.propagate``);
* gold    - claim triage, the live claim queue, fraud alerts, geographic claim
  clusters and sliding-window catastrophe alerts (``claimstream.operators.*``,
  ``claimstream.plans.gold``, ``claimstream.streaming.alerts``).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
