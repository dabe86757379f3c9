"""Order analytics on Spark.

Reads order events from a message topic, landed text files or a warehouse
table, totals the event ``count`` per order id and event-time bucket (minute,
hour or day) as a batch query or as a micro-batch stream, and writes the totals
to a result table, the console, JDBC or files.

Subpackages:

* ``functions`` - column expressions: message decoding and encoding, time
  buckets, load stamps.
* ``sources`` - catalog tables, topic records, landed text files, generated feeds.
* ``operators`` - DataFrame to DataFrame steps: record decoding, totals,
  result-log readers, distributed sequence numbers.
* ``sinks`` - per-batch writers and table writers.
* ``streaming`` - stream totals (deltas, changes, snapshots) and triggers.
* ``plans`` - end-to-end jobs and the batch queries built from them.
"""

__version__ = "0.1.0"
