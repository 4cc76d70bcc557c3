"""Minor-planet observation archive analytics on Spark.

The package turns fixed-width observation logs and orbit catalogs into typed
DataFrames and answers questions about them: when each object was first
observed, what its orbit is, how the archive grew, and where the data is
dirty. Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so plans stay inside the JVM and Catalyst can
prune, push down and pipeline them.

Sub-packages:

* ``functions`` - column expressions: fixed-width slices, id and date decoding.
* ``sources``   - readers and writers: logs, catalogs, CSV, buckets, tables.
* ``operators`` - table operators that compose with ``DataFrame.transform``.
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
