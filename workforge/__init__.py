"""workforge: a Spark-native people-analytics warehouse.

HR feeds (HRIS employees, ATS requisitions and applications, engagement
surveys) are landed as text, cleaned into typed one-row-per-key tables,
modelled as a star with a monthly workforce snapshot, and reported on with
DataFrame and Spark SQL jobs: headcount, attrition, hiring funnel, time to
fill, engagement, eNPS, data-quality checks and a post-load validation suite.
"""

from workforge.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
