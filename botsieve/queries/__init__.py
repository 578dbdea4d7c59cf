"""Entry points that run each analysis on a folder of platform tables: ``query(spark, folder)``.

The folder contains ``raw_users.parquet`` and the other tables defined in ``botsieve.sources.schemas``. Queries
that run a job write its outputs to scratch space and read the result back from there.
"""
