"""chainledger: token-transfer analytics for EVM chains on Apache Spark.

The library turns landed block-explorer responses into a Bronze table of raw
calls, a Silver table of decoded token transfers, and Gold tables of monthly
activity, wallet statistics and a classified daily ledger. Every operator is a
``DataFrame -> DataFrame`` function that handles all tokens at once; the
``plans`` package composes them into the jobs a scheduler runs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
