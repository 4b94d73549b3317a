"""Monthly climate-station analytics on Spark.

The package turns station documents (per-station text files of monthly
records) into a typed observation table, ranks stations, finds extreme
months and years with ties kept, computes cross-station means, reconciles
tables and releases, and keeps results current from streams of landing
documents.  Every operator is a function from DataFrame(s) to DataFrame.

Layout: ``sources`` (roster, documents, downloads, CSV), ``functions``
(column expressions), ``operators`` (cleaning, rankings, extremes, means,
climatology, quality, sketches, reconciliation, merges, audits, models),
``sinks`` (atomic folders, versioned tables, CSV report sets), ``plans``
(the report suite, the batch job and the query entry points) and
``streaming``.
"""
