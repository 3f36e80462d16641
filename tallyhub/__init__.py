"""tallyhub: sales and airport-operations analytics on Spark.

The package turns a bicycle-parts seller's order data and an airport hub's
flight and bag-handling data into reports, load-time rule checks and streaming
jobs.  Every job is a DataFrame-to-DataFrame function, so Catalyst plans the
joins, aggregates and windows and the work scales with the cluster.

Sub-packages:

* ``sources``   - reading the tables under declared schemas, file formats, sinks
* ``functions`` - column expressions (dates, money, labels) and SQL functions
* ``operators`` - reusable relational building blocks (ranking, lists,
  hierarchy walks, id assignment, sketches, joins)
* ``plans``     - the reports (sales, bill of materials, airport, baggage)
* ``rules``     - load-time checks, quotas, guards, encryption, validated loads
* ``streaming`` - Structured Streaming versions of the load rules and counters
* ``jobs``      - one ``(spark, folder)`` entry point per report
"""

__version__ = "0.1.0"
