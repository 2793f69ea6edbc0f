"""Regional bank-stress analytics on Spark.

The package turns raw bank fundamentals, filings, market headlines and a
labelled phrase corpus into entity-by-period panels, a news tone index,
two-stage stress scores, holdout evaluations and map-ready report tables.

Layout:

* ``sources``   -- table scans and sinks (Parquet, CSV, boundary tables).
* ``functions`` -- column expressions: cleaning, date parsing, keyword
  matching and text terms.  They compile to JVM expressions, no Python UDFs.
* ``operators`` -- DataFrame-to-DataFrame building blocks: panel derivation,
  TF-IDF and classifiers, model fits, metrics, regressions, geometry and
  approximate aggregates.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``
  returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__all__ = ["session"]
