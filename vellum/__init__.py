"""vellum: Bronze → Silver → Gold intake of spreadsheet and form exports on Spark.

The library turns landed form and spreadsheet exports (header rows plus cell
rows) into typed Silver tables, reject tables and an audit log, and maintains
Gold dimensions with idempotent merges.  Every job is a DataFrame plan; the
only Python that runs on executors is the workbook reader and an optional
sentiment scorer.

Sub-packages:

* ``vellum.functions`` – column expressions (cleaning, parsing, hashing, rules)
* ``vellum.sources``   – readers for the landed tables, CSV and workbook files,
  arrival notifications
* ``vellum.operators`` – routing, header resolution, quality splits, ordered
  de-duplication, merges and surrogate keys
* ``vellum.plans``     – the four loaders, Gold backfill, monitoring queries
  and marts
* ``vellum.streaming`` – Structured Streaming drivers that reuse the loaders
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
