"""Job costing and payroll analytics for an installation crew, on Spark.

The package turns the crew's books (jobs, materials, crews, tariffs and
workers) into prices, wage shares, monthly pay and reports, validates
incoming job and month requests, applies manual corrections and cascading
deletes, and offers Structured Streaming forms of the incremental jobs.

Everything is expressed with DataFrames and built-in Spark functions so
that Catalyst plans it and Tungsten runs it; money is exact ``decimal``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
