"""trendlens: social-post trends, stream decoding, profiling, signal and cost jobs on Spark.

The package is a set of plain functions over DataFrames. Column helpers live in
``trendlens.functions``, readers, decoders and sinks in ``trendlens.sources``,
batch operators in ``trendlens.operators``, streaming jobs in
``trendlens.streaming`` and the runnable jobs over a folder of tables in
``trendlens.plans``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
