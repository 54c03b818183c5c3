"""tillroll: a retail sales warehouse built on Spark DataFrames.

Raw invoice lines are loaded from CSV exports (bronze), deduplicated and modelled as
a star schema (silver), and aggregated into reporting marts (gold). Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole pipeline; only the
``sources`` and ``plans`` modules touch storage.
"""

from tillroll.config import Rules

__all__ = ["Rules"]
