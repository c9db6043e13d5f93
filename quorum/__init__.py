"""quorum: revenue, receivables and registry analytics for a professional licensing council, on Spark.

The package is made of plain ``DataFrame -> DataFrame`` and ``Column -> Column`` functions:

* ``quorum.sources``   declared schemas, readers (Parquet, JDBC) and versioned report publishing
* ``quorum.functions`` column expressions: id normalisation, code dictionaries, dates, rounding, display text
* ``quorum.operators`` reusable table operators: size-checked lookups, trend fitting, exact and
  approximate box statistics, blocked running totals
* ``quorum.plans``     the reports and whole jobs (finance, registry, indicators, observations, validation)
* ``quorum.streaming`` incremental versions of the revenue and case-intake reports
"""

__version__ = "0.1.0"
