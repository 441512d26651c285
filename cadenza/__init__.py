"""cadenza: sales, catalogue, customer and staff analytics for a digital music store on Spark.

Every job is a lazy DataFrame plan over the store's tables (see ``cadenza.store``); Catalyst
chooses join strategies, pushes filters and prunes columns.  Modules:

- ``sources``    typed table and CSV loading, schema checks
- ``functions``  column expressions shared by the jobs (names, revenue, exact percentages)
- ``operators``  reusable table operators (latest version per key, top-k, ranks, hierarchy,
                 connected components, sessions, co-occurrence counting)
- ``plans``      the reports and jobs, one function per job taking ``(spark, tables)``
- ``streaming``  Structured Streaming jobs over the invoice and invoice-line feeds
"""

__all__ = ["store", "schema"]
