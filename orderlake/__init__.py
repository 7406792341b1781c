"""orderlake: a Spark warehouse for multi-market phone-order data.

Raw order records from three markets (CSV, JSON and Parquet landing files) are
typed into a bronze layer with row-level lineage, reduced to the latest settled
version of each order and converted to US dollars in a silver layer, and
modelled as a star schema of six insert-only dimensions and one fact table in
a gold layer. Every step is a DataFrame plan; Spark decides how to run it.
"""

__all__ = ["config", "schemas"]
