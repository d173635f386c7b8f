"""meterlake: a Spark-native usage-metrics warehouse.

It ingests feed folders of pipe-quoted usage CSV files into one fact table of
replaceable batches, and rolls the facts up into monthly, daily and hourly
summaries per component, user and client.
"""

__version__ = "0.1.0"
