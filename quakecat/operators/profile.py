"""Profiles of the raw flat frame: column inventory, nulls and numeric summaries.

Each profile is one aggregation pass over the data (a single row of partial aggregates per task),
reshaped into one row per column afterwards. Profiles of the same data can share that pass, see `summary`.
Exact quartiles take a second pass, which sorts the distinct values over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakecat.session import reliable_checkpoint

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _is_null(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _value_counts(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(f"`{n}`")).alias(f"values{i}") for i, n in enumerate(df.columns)]]


def _null_counts(df: DataFrame) -> list[Column]:
    return [F.count_if(_is_null(df, n)).alias(f"nulls{i}") for i, n in enumerate(df.columns)]


def summary(df: DataFrame) -> DataFrame:
    """One row with all that the three profiles need of `df`, but for exact quartiles; made in one pass and stored."""
    return reliable_checkpoint(df.agg(*_value_counts(df), *_null_counts(df), *_numeric_stats(df)))


def profile_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Row and column counts, and each column's position, name, type and non-null count.

    `counts` is the summary of `df`, if there is one.
    """
    fields = df.schema.fields
    counts = df.agg(*_value_counts(df)) if counts is None else counts
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"values{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(rows, "n_rows").select(
        "position", "column_name", "data_type", "non_null", "n_rows", F.lit(len(fields)).alias("n_columns")
    )


def profile_nulls(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Nulls (and NaN in floating columns) per column, and their total. `counts` is the summary of `df`, if there is one."""
    names = df.columns
    counts = df.agg(*_null_counts(df)) if counts is None else counts
    rows = F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"nulls{i}").alias("nulls")) for i, n in enumerate(names)]))
    total = sum((F.col(f"nulls{i}") for i in range(len(names))), F.lit(0))
    return counts.select(rows, total.alias("total_nulls")).select("column_name", "nulls", "total_nulls")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def exact_quartiles(df: DataFrame, names: list[str]) -> DataFrame:
    """column_name, p25, p50 and p75 of each named column that has values, interpolated linearly.

    Distinct values and their counts are sorted into ranges. The ranges' sizes say which of them hold the
    wanted ranks, and only values of those ranges are counted through, each range by itself.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("double").alias("x")) for n in names])
    values = df.select(F.inline(cells)).where("x is not null").groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    values = reliable_checkpoint(values.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id()))

    column = Window.partitionBy("column_name")  # one row for each range
    sizes = values.groupBy("column_name", "part").agg(F.sum("n").alias("size")).withColumns(
        {
            "before": F.sum("size").over(column.orderBy("part")) - F.col("size"),
            "last": F.sum("size").over(column) - 1,
        }
    )
    shares = F.explode(F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    ranks = sizes.withColumn("share", shares).withColumn("place", F.col("last") * F.col("share"))
    ranks = ranks.withColumn("rank", F.explode(F.array(F.floor("place"), F.ceil("place"))))
    ranks = ranks.where("rank >= before and rank < before + size").select("column_name", "part", "before", "share", "place", "rank")

    wanted = values.join(F.broadcast(ranks.select("column_name", "part", "before").distinct()), ["column_name", "part"])
    inside = Window.partitionBy("column_name", "part").orderBy("x")
    counted = wanted.withColumn("upto", F.col("before") + F.sum("n").over(inside)).drop("before")
    found = counted.join(F.broadcast(ranks), ["column_name", "part"]).where("rank < upto and rank >= upto - n")
    part = F.col("place") - F.floor("place")
    between = F.when(part == 0, F.min("x")).otherwise((1 - part) * F.min("x") + part * F.max("x"))
    quartiles = found.groupBy("column_name", "share", "place").agg(between.alias("value"))
    picked = [F.max(F.when(F.col("share") == share, F.col("value"))).alias(name) for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))]
    return quartiles.groupBy("column_name").agg(*picked)


def _numeric_stats(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> list[Column]:
    aggs = []
    for i, n in enumerate(numeric_columns(df)):
        x = F.col(f"`{n}`").cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy) if approx else F.lit(None).cast("array<double>")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            q.alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    return aggs


def profile_numeric(df: DataFrame, approx: bool = False, accuracy: int = 10000, stats: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column (values as doubles).

    Exact quartiles interpolate linearly between order statistics; `approx=True` uses Spark's
    percentile sketch instead (rank error about 1/accuracy), which saves the second pass.
    `stats` is the summary of `df`, if there is one; approximate quartiles don't use it.
    """
    names = numeric_columns(df)
    stats = df.agg(*_numeric_stats(df, approx, accuracy)) if approx or stats is None else stats
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"n{i}").alias("count"),
                    F.col(f"mean{i}").alias("mean"),
                    F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                    F.col(f"min{i}").alias("min"),
                    F.get(F.col(f"q{i}"), 0).cast("double").alias("p25"),
                    F.get(F.col(f"q{i}"), 1).cast("double").alias("p50"),
                    F.get(F.col(f"q{i}"), 2).cast("double").alias("p75"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    profile = stats.select(rows)
    if approx or not names:
        return profile
    return profile.drop("p25", "p50", "p75").join(exact_quartiles(df, names), "column_name", "left").select(*profile.columns)


def preview_rows(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` catalog rows by id (binary order), then updated with nulls first."""
    return catalog.orderBy(F.asc("id"), F.asc_nulls_first("updated")).limit(n)


def _profile_sqls() -> tuple[str, str, str]:
    from quakecat.operators.curate import FLAT_FEATURES_SQL
    from quakecat.schema import RAW_COLUMNS

    flat = f"WITH flat AS ({FLAT_FEATURES_SQL}) "
    n = len(RAW_COLUMNS)
    cols = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
        f"count(*) AS n_rows, {n} AS n_columns FROM flat"
        for i, (c, t) in enumerate(RAW_COLUMNS)
    )
    nulls_expr = {c: (f"{c} IS NULL OR isnan({c})" if t == "double" else f"{c} IS NULL") for c, t in RAW_COLUMNS}
    per = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {nulls_expr[c]}) AS nulls FROM flat" for c, _ in RAW_COLUMNS)
    nulls = f"SELECT column_name, nulls, CAST(sum(nulls) OVER () AS BIGINT) AS total_nulls FROM ({per})"
    numeric = [c for c, t in RAW_COLUMNS if t in ("bigint", "int", "double")]
    stats = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
        f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
        f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM flat)"
        for c in numeric
    )
    return flat + cols, flat + nulls, flat + stats


# Reference SQL (DuckDB) for the three raw-frame profiles.
PROFILE_COLUMNS_SQL, PROFILE_NULLS_SQL, PROFILE_NUMERIC_SQL = _profile_sqls()
