"""loadstar: turn messy flat exports into validated warehouse tables, and report
on promotion campaigns, with Spark's DataFrame and SQL APIs.

Subpackages:
    functions  column expressions (text cleanup, exact rounding, labels, key text)
    sources    typed export reader, table writers, year partitions, JDBC, layouts
    operators  generic profiling, cleaning, integrity and analytics operators
    plans      the logistics and campaign jobs built from those operators
    streaming  Structured Streaming ingest and running reports
"""

__version__ = "0.1.0"
