"""Properties: panel results ignore input order and partitioning; scores stay in range."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stresspanel.operators.panel import PanelSpec, derive_panel
from stresspanel.plans.state import clean_fundamentals

SCHEMA = "STNAME string, YEAR string, ASSET double, NETINC double"

rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(2000, 2012),
              st.one_of(st.none(), st.floats(0, 1000, allow_nan=False), st.just(0.0)),
              st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
    min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1]))


def _panel(spark, data, parts):
    df = spark.createDataFrame([(s, str(y), a, n) for s, y, a, n in data], SCHEMA).repartition(parts)
    out = derive_panel(clean_fundamentals(df), PanelSpec())
    return sorted(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in out.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_panel_ignores_order_and_partitioning(spark, data):
    a = _panel(spark, data, 1)
    b = _panel(spark, list(reversed(data)), 3)
    assert a == b
    for r in a:
        severity, bad = r[-1], r[-2]
        assert bad in (0, 1)
        assert severity is None or severity >= 0.0
