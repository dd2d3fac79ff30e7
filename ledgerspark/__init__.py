"""ledgerspark: double-entry accounting analytics on Apache Spark.

The package turns ERP export files into typed books, keeps them current with
batch and streaming merges, and computes financial statements, receivables,
sales and inventory reports, Indian GST returns, input-tax-credit
reconciliation, e-invoice payloads and bulk validations.  Every operator is a
function from DataFrames to a lazy DataFrame built from Spark's own column
functions, with exact decimal arithmetic.

Layout:

* ``functions``  column helpers shared by every operator (live filter, blank
  test, ERP field rules for amounts, dates and booleans, trigrams).
* ``sources``    landed export files to typed tables (triage, masters,
  vouchers, statements and tax returns, import results).
* ``operators``  reports, reconciliations, validations, payloads and views.
* ``plans``      incremental load, merges, deletions and sinks.
* ``streaming``  Structured Streaming versions of the merges.
* ``jobs``       one ``(spark, books_dir)`` entry point per named job, with
  the standard parameters.
"""

__version__ = "0.1.0"
