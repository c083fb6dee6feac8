"""starloom: star-schema ETL on Spark.

Turns raw music-listening logs, song metadata, traveller-arrival records and
their code books into clean fact and dimension tables, key-lookup tables,
reports and quality gates, using only Spark's DataFrame, SQL and Structured
Streaming APIs.

Layout:

* ``sources``   - readers for JSON, CSV, Parquet, and code-book JSON
* ``sinks``     - Parquet/CSV writers, table reset and replacement
* ``functions`` - ``Column -> Column`` helpers (text, dates, ids, similarity)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (dedup, joins,
  load modes, surrogate keys, top-k, profiling, quality checks)
* ``models``    - table builders of the music, listening and arrivals models
* ``plans``     - runnable jobs ``(spark, data_dir) -> DataFrame`` over a folder
  of input tables
* ``streaming`` - incremental loads driven by Structured Streaming
"""

__all__ = []
