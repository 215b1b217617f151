"""lineforge: counting, grouping and ordering text records on Spark.

Text lines land as files in dataset folders; lineforge resolves which files are
current, ingests their lines strictly into typed tables (malformed lines go to
a quarantine with a reason), counts words, sorts records by value or by
composite integer keys, writes globally ordered or key-sharded text exports and
keeps tables current as new files land.
"""

__version__ = "0.1.0"
