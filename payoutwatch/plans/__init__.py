"""Jobs built from the operators: the daily run, backfill, sweep, reports and checks.

Every job function takes ``(spark, tables_dir)`` plus keyword settings and returns a
DataFrame; jobs that write (the case store, the ledger ingest) do so before returning.
"""
