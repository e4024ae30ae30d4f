"""Named jobs of the churn workload.

Each job is a function ``job(spark, folder, ...)`` that reads the input tables
of ``folder`` (see ``retention.sources.tables``), does its work on Spark and
returns the resulting DataFrame.  Jobs that must persist tables write them to
a fresh run folder below the cluster's shared folder and return the stored
result.  Several modules also carry reference SQL (DuckDB dialect, over views
named like the input tables) that states what a job returns; the tests compare
the jobs with it.
"""
