"""skyfold: weather observation and forecast analytics on Apache Spark.

The package turns hourly weather API responses into a small warehouse:
landing documents, raw JSON envelopes, typed staging views, deduplicated
histories, daily marts, forecast verification, data-quality checks and
anomaly monitors.  Every operator is a DataFrame-to-DataFrame function built
from Spark SQL built-ins, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
