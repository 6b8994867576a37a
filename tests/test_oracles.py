"""Each query compared with its reference SQL run by DuckDB over the same tables."""

import pytest

from quakecat.operators import  profile, sequence
from quakecat.plans import jobs
from quakecat.sources import feed
from tests.conftest import duck


@pytest.mark.parametrize("approx", [False, True])
def test_numeric_profile_close_to_reference(spark, data_dir, approx):
    tables = f"{data_dir}/odd"
    got = {r.column_name: r for r in profile.profile_numeric(jobs.raw_flat(spark, tables), approx=approx).collect()}
    expected = duck(tables).execute(profile.PROFILE_NUMERIC_SQL).fetchall()
    assert set(got) == {r[0] for r in expected}
    for name, count, mean, std, lo, p25, p50, p75, hi in expected:
        g = got[name]
        assert g["count"] == count and g["min"] == lo and g["max"] == hi
        assert g["mean"] == pytest.approx(mean, rel=1e-12)
        assert g["std"] == pytest.approx(std, rel=1e-9)
        if not approx:
            assert (g.p25, g.p50, g.p75) == pytest.approx((p25, p50, p75), rel=1e-12)
