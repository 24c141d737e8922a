"""Counter-snapshot analytics for team competitions, built on Spark.

Players are rostered into teams; every run stores a snapshot of each player's
lifetime counters (skills, bosses, clue scrolls and account totals).  This
package loads landed roster and snapshot documents into append-only tables,
works out each player's latest change and total gain for every metric, lays
the results out as wide reports and turns gains into rate-weighted efficiency
scores.  Everything runs as DataFrame, SQL or Structured Streaming jobs.

Sub-packages:

* ``functions`` -- column expressions (labels, time formatting, matching).
* ``sources``   -- table and document readers, and the writable store.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- named jobs taking ``(spark, data_dir)``.
* ``streaming`` -- restartable streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
