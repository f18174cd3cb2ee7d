"""Incremental ingestion, deduplication and language-model labelling of scraped offers on Spark.

The package turns JSON Lines files dropped by web scrapers into a raw offers table, keeps a
table of distinct product descriptions up to date, sends only unlabelled products to a
caller-supplied model in distributed batches, validates the answers, and publishes the labels
as a keyed feature table. Every step is a Spark job that is safe to rerun.

Layout:

- ``functions``: column expressions (strict JSON lines, model answers, hashing, rendering).
- ``sources``: tables in the session catalog and the JSON Lines file source.
- ``operators``: DataFrame-to-DataFrame steps (selection, batching, model calls, features).
- ``streaming``: Structured Streaming jobs (file ingest, distinct products, classification).
- ``plans``: reports and end-to-end jobs over the tables, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
