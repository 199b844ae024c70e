"""casestar: a Spark-native engine for daily reports of running (cumulative) case counts.

It binds drifting CSV report layouts to one typed schema, cleans place names and
update times, keeps one row per place and day, builds a star schema (location and
date dimensions plus a case fact with daily increments), checks data quality and
keeps everything current as new report files land.  Every step is a DataFrame
plan, so Catalyst and AQE pick the physical strategy.
"""

__version__ = "0.1.0"
