"""lendcraft: loan-book analytics as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

- ``sources``: table readers, stream sources, CSV, JDBC and merge-table sinks.
- ``functions``: column expressions (wire parsing, numeric text, time buckets,
  text tokens, hash split, model scoring).
- ``operators``: DataFrame-to-DataFrame steps (fraud rules, risk preparation,
  sentiment, normalization, repayment features, quality checks, sketches).
- ``plans``: batch jobs and reports over the loan tables.
- ``streaming``: Structured Streaming jobs over the application and servicing
  streams.
"""

__all__ = ["schemas"]
