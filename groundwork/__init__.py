"""groundwork: Spark jobs for a construction-activity lakehouse.

The package lands daily CSV batches of four base tables (activities, projects,
contractors, materials), keeps the newest version of every record, checks
declarative quality rules, builds a wide activity fact and four analytics
tables, and answers the dashboard's questions. Every job is a DataFrame plan
that Spark partitions and shuffles; nothing is collected to the driver.
"""

__all__ = ["session"]
