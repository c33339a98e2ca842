"""cartwheel: e-commerce event and purchase pipelines on Spark.

Decode and validate purchase and event messages, route purchases into valid
and quarantined lake zones, alert on large orders, keep per-user event counts
current, and compute sales, basket and customer-segment analyses.
"""
