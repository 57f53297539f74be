"""marquee: a Spark-native warehouse for daily popularity snapshots of a movie catalogue.

Raw API payloads land in an append-only log (bronze), are deduplicated and normalized into
constraint-checked tables (silver), exposed as a star schema (gold) and analysed with
window functions and aggregates. A digest job renders one HTML message per snapshot date.

Every job is a DataFrame function: it takes DataFrames (or table paths) and returns a lazy
DataFrame, so Catalyst prunes columns, pushes filters into the Parquet scans and picks the
join strategies.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
