"""Spark-native supply-chain planning.

From daily sales per SKU, a SKU-to-plant mapping and a transport network, the
jobs in this package backtest and select a demand forecast per SKU, recommend
pack sizes, compare financial scenarios, size production batches, report plant
utilisation and choose low-cost delivery routes under capacity limits.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole chain; see ``supplyplan.plans`` for the composed jobs.
"""

__version__ = "0.1.0"
