"""keelson: DataFrame operators and batch jobs for forum dumps, web and service logs,
publication exports and price feeds, built on Spark SQL expressions."""

__version__ = "0.1.0"
