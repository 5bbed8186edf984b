"""tillstar: a Spark-native retail sales warehouse.

Point-of-sale systems deliver sales as CSV files and the product master
arrives as CSV files too.  tillstar validates both, enriches every sale with
its product's current master row, sets aside malformed, unmatched and
duplicate lines, loads a star schema (five dimensions and one fact) and
answers OLAP questions over it, in batch or with Structured Streaming.

Every step is a DataFrame-in, DataFrame-out function, so batch jobs and
streaming micro-batches share one implementation and Catalyst plans all of it.
"""

__version__ = "0.1.0"
