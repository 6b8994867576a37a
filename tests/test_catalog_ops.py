"""Catalog maintenance operators: newest versions, version history, rollups, variants."""

import pandas as pd

from quakecat.operators import catalog_ops
from quakecat.operators.catalog_ops import fold_spelling
from quakecat.operators.curate import curate
from quakecat.operators.impacts import latest_impacts
from quakecat.plans.tables import catalog, table
from tests.features import feature, features_df


def test_dedupe_keeps_newest(spark, data_dir):
    cat = catalog(spark, f"{data_dir}/odd")
    ded = catalog_ops.dedupe_catalog(cat).toPandas()
    full = cat.toPandas()
    assert ded.id.is_unique and set(ded.id) == set(full.id)
    newest = full.groupby("id").updated.max()
    merged = ded.set_index("id").updated.reindex(newest.index)
    assert ((merged == newest) | (merged.isna() & newest.isna())).all()


def test_dedupe_null_updated_ranks_lowest(spark):
    rows = [feature("x", updated=None, mag=1.0, time=0), feature("x", updated=5, mag=2.0, time=0)]
    r = catalog_ops.dedupe_catalog(curate(features_df(spark, rows))).collect()
    assert len(r) == 1 and r[0].magnitude == 2.0


def test_versions_laws(spark, data_dir):
    cat = catalog(spark, f"{data_dir}/odd")
    v = catalog_ops.catalog_versions(cat).toPandas()
    pairs = cat.where("updated is not null").select("id", "updated").distinct().toPandas()
    assert len(v) == len(pairs)
    assert (v.groupby("id").is_current.sum() == 1).all()
    for _, g in v.groupby("id"):
        g = g.sort_values("updated")
        assert list(g.version) == list(range(1, len(g) + 1))
        assert list(g.superseded_at[:-1]) == list(g.updated[1:])


def test_rollup_laws(spark, data_dir):
    r = catalog_ops.yearly_network_rollup(catalog(spark, f"{data_dir}/odd")).toPandas()
    total = r[r.level == "all"].events.iloc[0]
    assert r[r.level == "year"].events.sum() == total
    yn = r[r.level == "year_network"].groupby(r.year.fillna(-1)).events.sum()
    yr = r[r.level == "year"].set_index(r[r.level == "year"].year.fillna(-1)).events
    assert (yn.sort_index() == yr.sort_index()).all()


def test_approx_distinct_within_bounds(spark, data_dir):
    cat = catalog(spark, f"{data_dir}/sf0.01")
    approx = catalog_ops.distinct_events_approx(cat).toPandas()
    exact = cat.groupBy("network", "year").agg({"id": "count"}).toPandas()
    exact_distinct = cat.select("network", "year", "id").distinct().groupBy("network", "year").count().toPandas()
    m = approx.merge(exact_distinct, on=["network", "year"], how="outer")
    assert len(m) == len(exact)
    assert ((m.approx_events - m["count"]).abs() <= 0.05 * m["count"] + 1).all()


def test_fold_spelling():
    assert fold_spelling("  Ｊａｐａｎ  Region ") == "japan region"
    assert fold_spelling("STRASSE") == fold_spelling("straße")


def test_country_variants(spark):
    # Made-up places whose suffixes differ only in case, spacing and width.
    places = ["a, Japan", "b, Japan", "c, JAPAN", "d, Ｊａｐａｎ", "e, Peru", "f, Chile ", "g, Chile"]
    rows = [feature(f"e{i}", place=p, time=0) for i, p in enumerate(places)]
    got = {r.folded: r for r in catalog_ops.country_variants(curate(features_df(spark, rows))).collect()}
    assert set(got) == {"japan", "chile"}
    assert got["japan"].spellings == ["JAPAN", "Japan", "Ｊａｐａｎ"]
    assert (got["japan"].rows, got["japan"].top_spelling) == (4, "Japan")
    assert got["chile"].top_spelling == "Chile"


def test_latest_impacts(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = latest_impacts(table(spark, folder, "impact_reports"), table(spark, folder, "quake_features")).toPandas()
    rep = table(spark, folder, "impact_reports").toPandas().drop_duplicates()
    rep = rep[rep.event_id.notna()]
    best = rep.sort_values(["reported_at", "report_id"]).groupby("event_id").tail(1).set_index("event_id")
    got = got.set_index("event_id")
    assert set(got.index) == set(best.index)
    assert (got.report_id.sort_index() == best.report_id.sort_index()).all()
    ids = set(table(spark, folder, "quake_features").select("id").toPandas().id)
    assert (got.known == got.index.isin(ids)).all()


def test_strongest_per_group(spark, data_dir):
    ded = catalog_ops.dedupe_catalog(catalog(spark, f"{data_dir}/sf0.001"))
    got = catalog_ops.strongest_per_group(ded).toPandas()
    d = ded.toPandas()
    d["country"] = d.country.fillna("<null>")
    d = d.sort_values(["magnitude", "id"], ascending=[False, True])
    exp = d.groupby(["country", "year"], dropna=False).head(3)
    assert set(got.id) == set(exp.id)
    assert pd.Series(got["rank"]).between(1, 3).all()
