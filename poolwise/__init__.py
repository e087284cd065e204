"""poolwise: tip-pool payroll analytics on Spark.

Shift records and daily takings go in; per-employee tip payouts, an early
clock-out audit log and data-quality reports come out. Every step is a
DataFrame transformation, so Catalyst plans the whole job and the same code
runs on a laptop or a large cluster.
"""

from poolwise.settings import PoolSettings

__all__ = ["PoolSettings"]
