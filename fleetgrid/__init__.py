"""fleetgrid: truck GPS analytics on Spark DataFrames.

Range queries, dwell ranking, coordinate maths, nearest-road map matching,
keyed fix stores, seeded k-means and word counts, each written as lazy
DataFrame plans over Parquet tables so that Catalyst prunes columns, pushes
filters into the scan and plans the shuffles.
"""

__version__ = "0.1.0"
