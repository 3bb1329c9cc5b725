"""fieldrev: field-operations revenue analytics on Spark.

The package turns raw extracts of a field-services business (work tickets, the
operating-time journal, the revenue ledger and crew-unit capacity) into
operating days, monthly fact tables, reconciliations, profiles and
gradient-boosted forecasts.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the cluster scales it.

Layout:

* ``sources``   - declared schemas, readers and writers.
* ``functions`` - ``Column`` builders (fiscal month, base ticket, statistics).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental versions of two jobs on Structured Streaming.
"""

__version__ = "0.1.0"
