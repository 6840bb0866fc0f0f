"""The warehouse itself: models, quality suites, gated loads and runnable jobs.

bronze, silver, gold   the layer models (pure functions of DataFrames)
quality, gating        the check suites and the gate between layers
daily_run              the scheduled incremental run
address_landing        landing daily address files into bronze
warehouse_jobs, check_jobs, calendar_jobs
                       runnable jobs over a folder of raw tables
"""
