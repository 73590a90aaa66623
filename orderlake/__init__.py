"""A procurement data lake on Spark that builds a validated star schema and reports from purchase-order workbooks."""

__version__ = "0.1.0"
