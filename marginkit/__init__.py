"""Unit economics analytics for a subscription service, built on Spark.

Every job takes a Spark session and a data source, and returns a DataFrame:

    from marginkit import analytics, build_session

    analytics.current_profitability(build_session(), "/data/export").show()
"""

from marginkit.assumptions import CostModel
from marginkit.session import build_session
from marginkit.sources.store import Store
from marginkit.sources.tables import Source, open_tables

__all__ = ["CostModel", "Source", "Store", "build_session", "open_tables"]
