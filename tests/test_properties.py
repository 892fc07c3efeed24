"""Property tests: order-dependent rules equal their sequential models on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adsift.operators import reuse as RU
from tests.models import anchor_roles
from tests.test_reuse import REQ_SCHEMA, payload_df, req

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["long_name_000.mp4", "long_name_111.mp4"]), st.integers(0, 200), st.booleans()),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=rows_strategy)
def test_anchor_reuse_property(spark, rows):
    reqs = [req(i + 1, name, day, url=f"h.example/{i + 1}.mp4") for i, (name, day, _ok) in enumerate(rows)]
    ok_urls = [f"h.example/{i + 1}.mp4" for i, (_n, _d, ok) in enumerate(rows) if ok]
    df = spark.createDataFrame(reqs, REQ_SCHEMA)
    got = {r.id: (r.role, r.root_id) for r in RU.anchor_reuse(df, payload_df(spark, ok_urls)).collect()}
    base = dt.date(2016, 6, 1)
    want = anchor_roles([(i + 1, name, base + dt.timedelta(days=day), ok) for i, (name, day, ok) in enumerate(rows)])
    assert got == want


def admission_model(files, existing):
    loaded, out = set(), {}
    for path, keys in sorted(files.items()):
        if len(keys) != len(set(keys)) or set(keys) & existing or set(keys) & loaded:
            out[path] = False
        else:
            out[path] = True
            loaded |= set(keys)
    return out


files_strategy = st.dictionaries(st.sampled_from([f"f{i}" for i in range(8)]),
                                 st.lists(st.sampled_from("abcdefghij"), min_size=0, max_size=4), min_size=1)
