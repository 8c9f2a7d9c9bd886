"""gridweather: weather-driven electricity demand analytics on Apache Spark.

The package lands daily station weather and daily regional demand, cleans
both with declarative quality rules, assigns stations to grid regions,
computes heating and cooling degree days, and publishes bronze, silver and
gold tables plus a set of analyses over the joined weather-and-demand table.

Every transformation is a pure ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; reading and writing happen only at the edges
(``gridweather.sources``) and in the refresh plans (``gridweather.plans``).
"""

__version__ = "0.1.0"
