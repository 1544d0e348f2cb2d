"""Uptime and quality-of-service analytics for a fleet of HTTP services, on Apache Spark.

Monitors probe health endpoints and publish *pings* to a topic. The processor archives every ping
in a *raw lake* and aggregates them into one-minute *windows* in a *metrics lake*. Reports, alerts,
models and maintenance jobs read those two lakes.
"""

__version__ = "0.1.0"
