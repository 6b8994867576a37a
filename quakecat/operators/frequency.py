"""How common strong earthquakes are against weak ones: the Gutenberg-Richter relation, fitted for each seismic belt.

The number of events of magnitude m or more falls as 10 ** (a - b * m), as far down as a catalog is complete.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.functions.places import BELT_WIDE, classify, classify_sql
from quakecat.operators.catalog_ops import NEWEST_CTE_SQL
from quakecat.operators.curate import CATALOG_CTE_SQL

#: Half the width of the bins that magnitudes are rounded to.
HALF_BIN = 0.05


def frequency_magnitude(events: DataFrame) -> DataFrame:
    """Completeness, b-value and a-value of each belt, from catalog rows with one row for each event.

    Magnitudes are rounded to one decimal, halves up by their decimal digits. A catalog counts as complete from the
    magnitude on that most events have (the greatest one of equals). The b-value is the maximum-likelihood one for binned
    magnitudes. Only earthquakes of known magnitude count; zero stands for unknown.
    """
    known = events.where((F.col("event_type") == "earthquake") & (F.col("magnitude") > 0))
    bins = known.groupBy(classify("place", BELT_WIDE).alias("region"), F.round("magnitude", 1).cast("decimal(10,1)").alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    complete = bins.groupBy("region").agg(F.max_by("m", F.struct("n", "m")).alias("completeness"))
    # From here on there is a row for each belt and tenth of a magnitude.
    fitted = bins.join(complete, "region").where("m >= completeness").groupBy("region", F.col("completeness").cast("double")).agg(
        F.sum("n").alias("events"), F.sum(F.col("m") * F.col("n")).cast("double").alias("total")
    )
    mean = F.col("total") / F.col("events")
    b = F.lit(math.log10(math.e)) / (mean - F.col("completeness") + HALF_BIN)
    fitted = fitted.select("region", "completeness", "events", mean.alias("mean_magnitude"), b.alias("b_value"))
    return fitted.withColumn("a_value", F.log10("events") + F.col("b_value") * F.col("completeness"))


# Reference SQL (DuckDB), event by event.
FREQUENCY_MAGNITUDE_SQL = f"""{CATALOG_CTE_SQL}, {NEWEST_CTE_SQL},
known AS (SELECT {classify_sql('place', BELT_WIDE)} AS region, round(CAST(CAST(magnitude AS VARCHAR) AS DECIMAL(18, 9)), 1) AS m
  FROM newest WHERE event_type = 'earthquake' AND magnitude > 0),
modes AS (SELECT region, m AS completeness FROM known GROUP BY region, m
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, m DESC) = 1),
fits AS (SELECT region, CAST(completeness AS DOUBLE) AS completeness, count(*) AS events, CAST(sum(m) AS DOUBLE) / count(*) AS mean_magnitude
  FROM known JOIN modes USING (region) WHERE m >= completeness GROUP BY ALL)
SELECT *, log10(exp(1)) / (mean_magnitude - completeness + {HALF_BIN}) AS b_value, log10(events) + b_value * completeness AS a_value FROM fits
"""
