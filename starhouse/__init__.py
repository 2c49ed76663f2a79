"""starhouse: a Spark-native sales data warehouse.

Loads raw CRM and ERP extracts into a bronze layer, cleans them into silver,
models a gold star schema (two dimensions and an order-line fact), and offers
exploration, ranking, trend, segmentation, reporting and data-quality jobs as
DataFrame functions that run on Spark at any scale.
"""

__version__ = "0.1.0"
