"""Sales and margin analytics for a retail order system, built on Spark DataFrames.

Raw order, customer, product and region extracts are cleaned into staging tables, shaped into a
star schema with cent-exact revenue, discount, cost and profit measures, and summarised into
monthly KPIs, growth rates, profitability marts, summaries and data-quality reports.
"""

__version__ = "0.1.0"
