"""helpsift: predict product review helpfulness with Apache Spark."""

__version__ = "0.1.0"
