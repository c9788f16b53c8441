"""tillroll: a Spark-native retail analytics engine.

It cleans raw invoice lines from spreadsheet deliveries, loads them into a star-schema
warehouse insert-only, serves the dashboard's sales figures, and mines customers with
k-means segmentation and a spend regression.  Every job is a DataFrame plan; work that
reaches the Spark driver is limited to scalars (fences, model coefficients, row counts).
"""

__version__ = "0.1.0"
