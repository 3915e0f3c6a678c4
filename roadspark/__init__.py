"""roadspark: road-asset and road-network data processing on Apache Spark.

The package turns landed pages of a road-data service (nested JSON feature
and road-network records), its feature-type catalogue, change requests and
loose line geometry into tables, changeset documents and exports. Every job is
a composition of DataFrame operators, so Catalyst and adaptive execution plan
the physical work.

Layout:

* ``sources``   -- reading landed pages, the catalogue and saved changesets.
* ``functions`` -- column expressions (WKT geometry, array summaries, params).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``sinks``     -- CSV/TXT export and changeset document writers.
* ``streaming`` -- incremental and streaming ingestion.
"""

__all__ = ["session"]
