"""martlake: a Spark-native warehouse for marketplace data.

The package loads raw landed tables against declared field contracts, keeps
current versions of orders, accounts and order lines, runs stored SQL models
and computes customer, seller and catalog analytics. Every function takes and
returns Spark DataFrames; nothing is pulled through the driver.
"""

__all__ = ["contracts", "functions", "operators", "plans", "sources", "streaming"]
