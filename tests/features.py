"""Hand-built archived features for edge-case tests (made-up events, not real catalog data)."""

from __future__ import annotations

from quakecat.schema import FEATURE_DDL

PROPS = [
    "mag", "place", "time", "updated", "felt", "cdi", "mmi", "alert", "status", "tsunami", "sig", "net",
    "code", "ids", "sources", "types", "nst", "dmin", "rms", "gap", "magType", "type", "title",
    "magError", "depthError", "magNst", "locationSource", "magSource",
]


def feature(fid, coords=(0.0, 0.0, 10.0), geometry=True, **props):
    values = {p: None for p in PROPS}
    values.update(props)
    geom = (None, list(coords) if coords is not None else None) if geometry else None
    return (fid, "Feature", tuple(values[p] for p in PROPS), geom)


def features_df(spark, rows):
    return spark.createDataFrame(rows, FEATURE_DDL)
