"""tessera: spatial, space-time and partitioned-table analytics as Spark DataFrame jobs.

The package is organised by role:

- ``tessera.functions``: column expressions (text parsing, geometry, space-time
  cells, scores) and their SQL registrations.
- ``tessera.sources``: readers that turn raw text tables into typed DataFrames,
  splitting malformed rows into a quarantine.
- ``tessera.operators``: the analyses themselves (spatial joins, hot zones, hot
  cells, ordinals and sorting, fragment layouts, joins, business search,
  data-quality reports, de-duplication).
- ``tessera.sinks``: report writers in the line formats the analyses publish.
- ``tessera.plans``: named jobs of ``(spark, table_dir)`` that read the input
  tables and run an analysis with its default parameters, plus the launch
  parsers that run a list of analyses in one go.
- ``tessera.streaming``: Structured Streaming versions of the incremental jobs.

Every function takes and returns DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
