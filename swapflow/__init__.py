"""swapflow: capital-flow analytics for decentralized-exchange swap logs on Spark.

Raw contract logs are decoded into pool swaps, priced in USD, collapsed into the
trades users intended, and summarised into flow metrics, marts, quality checks
and reconciliations. Every step is a DataFrame-to-DataFrame function, so the same
code serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
