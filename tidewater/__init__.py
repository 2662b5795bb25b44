"""Ferry-operator analytics on Spark.

Cleans and checks the raw fleet, timetable, booking and cabin-stock tables,
joins them into per-sailing and per-ticket tables, and computes sales,
passenger and voyage marts and KPIs, all as DataFrame jobs.
"""
