"""aulaflow: learning-platform analytics and enrolment reconciliation on Spark.

Reports (access, activities, grades, feedback, mail) are built from the
platform's tables with DataFrame operations; registrar jobs (roster
enrolment, change feed, withdrawals) plan their effects as DataFrames and
commit them as versioned tables.  Nothing here collects report rows to the
driver.
"""

__all__ = ["config", "jobs"]
