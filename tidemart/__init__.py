"""tidemart: marketplace order analytics on Spark.

The package turns the raw tables of an online marketplace (orders, items,
products, buyers, sellers, payments, reviews and category names) into an
item-level enriched table, a deduplicated fact table, four dimensions, four
marts, dashboard report queries and a data-quality report. Every step is a
function from DataFrames to a DataFrame, so Catalyst plans the whole chain and
nothing passes through the Spark driver.

Layout:

* ``sources``   - declared schemas and readers for the raw tables, landing.
* ``functions`` - column expressions (timestamp parsing, calendar parts, keys).
* ``operators`` - reusable table operators (top-1 per key, lookups, checks).
* ``plans``     - the models and report queries built from the operators.
* ``sinks``     - Parquet, partitioned, clustered, bucketed and warehouse writes.
* ``streaming`` - Structured Streaming versions of the order jobs.
* ``jobs``      - one function per job, taking a session and a source folder.
"""

__version__ = "0.1.0"
