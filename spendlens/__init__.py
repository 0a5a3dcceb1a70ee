"""spendlens: marketing attribution on Spark.

Loads landed ad-platform reports and CRM extracts, attributes each lead to a
campaign, ad group and keyword from its tracking tags, and builds reconciled
daily marts of spend, leads, deals and revenue with KPIs and data checks.
"""
