"""Loan-portfolio analytics on Spark.

The package turns delivered consumer-loan records into a clean loan table,
a star schema with a risk-scored fact, a funding budget, dashboard datasets,
data-quality checks and reports.  Every operator is a DataFrame -> DataFrame
or Column -> Column function built from Spark built-ins, so the same code
runs on a laptop and on a cluster.

Sub-packages:

* ``functions`` -- column expressions: parsing, flags, bands, rounding, measures.
* ``sources``   -- reading the delivered tables and CSV lines, writing outputs.
* ``operators`` -- table-level steps: upsert, cleaning, ids, star schema,
  scoring, budget, sampling, quality checks.
* ``plans``     -- reports, dashboard datasets and the end-to-end jobs.
* ``streaming`` -- incremental versions of the upsert and its live counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
