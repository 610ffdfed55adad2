"""riskframe: chargeback and payment-fraud analytics as composable Spark DataFrame jobs.

Every operator is a plain function from DataFrame(s) to a DataFrame, so operators chain
with ``DataFrame.transform`` and stay lazy until a job writes or collects its result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
