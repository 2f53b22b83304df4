"""Order fulfillment analytics on Apache Spark.

Stagewise derives lead times, SLA outcomes and bottlenecks from an orders table and a log of stage
transitions, keeps them up to date, and uses them to build reports, dashboard data and forecasts.
"""

from stagewise.operators.fact import order_fact, order_fact_extended
from stagewise.operators.lifecycle import Process

__all__ = ["Process", "order_fact", "order_fact_extended"]
