"""Account clusters against a brute-force union-find over the same links."""

import os

from shoplens.operators import graph
from shoplens.plans import alerts
from tests.refcheck import duck_connection

LINKS_SQL = """
SELECT DISTINCT json_extract_string(j, '$.uid') AS uid, json_extract_string(j, '$.mid') AS mid
FROM (SELECT try_cast(value AS JSON) AS j FROM app_logs)
WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.mid') <> ''
  AND json_extract_string(j, '$.uid') IS NOT NULL
"""


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, mid in links:
        a, b = find(("u", uid)), find(("m", mid))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        uids = sorted(n[1] for n in members if n[0] == "u")
        mids = [n for n in members if n[0] == "m"]
        for u in uids:
            out[u] = (uids[0], len(uids), len(mids))
    return out


def test_clusters_match_union_find(spark, data_root):
    tables = os.path.join(data_root, "odd")
    links = duck_connection(tables).execute(LINKS_SQL).fetchall()
    expected = _union_find(links)
    got = {r.uid: (r.cluster_id, r.accounts, r.devices)
           for r in alerts.account_device_clusters(spark, tables).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "u string, v string")
    comps = graph.connected_components(edges).collect()
    assert len(comps) == n + 1
    assert {r.component for r in comps} == {"n0000"}
