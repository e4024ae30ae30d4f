"""Customer churn analytics on Apache Spark.

The package turns three raw landing feeds (users, orders and app events) into
bronze, silver and gold tables, trains and applies a churn model with MLlib and
produces the revenue and at-risk reports.  Every job is a composition of
DataFrame operators so Catalyst plans the work; nothing is collected to the
driver except schemas, small metric rows and fitted model parameters.

Layout:

* ``sources``    -- reading the given tables and landed files, ingest, schemas, sinks
* ``functions``  -- column expressions (hashing, strict date parsing, key hashes)
* ``operators``  -- reusable DataFrame operators (cleaning, statistics, reports, ML...)
* ``streaming``  -- Structured Streaming jobs (silver feeds, continuous ingest)
* ``plans``      -- the named jobs, each a function of ``(spark, folder)``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
