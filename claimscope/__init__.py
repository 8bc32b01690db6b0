"""claimscope: delivery-claims analytics on Apache Spark.

Raw damage and shortage exports are conformed into one `claims` table; the
operators in `claimscope.operators` compute the dashboard's KPIs, rankings,
Pareto classes, recurrence dossiers, route geography, fraud rules and trends
as lazy DataFrame plans, and `claimscope.plans.jobs` wires them to a data
folder.
"""
__version__ = "0.1.0"
