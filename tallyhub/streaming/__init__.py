"""Structured Streaming jobs: quotas, totals, alerts, de-duplication and
encryption applied to rows as they arrive.

Jobs that keep state in ordinary tables write each micro-batch under its batch
id (``batch_id=N`` folders, overwritten on replay) and read state only from
earlier batch ids, so a replayed micro-batch rewrites exactly what it wrote
before.  Jobs with Spark-managed state (de-duplication, aggregation) rely on
the query checkpoint.
"""
