"""Studio networks against a union-find over the same links."""

from __future__ import annotations

from catalog_analytics.operators.graph import studio_components
from catalog_analytics.plans import reports


def brute_components(pub_links, dev_links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_app_p, by_app_d = {}, {}
    for a, p in pub_links:
        if a is not None and p is not None:
            by_app_p.setdefault(a, set()).add(p)
            find(("p", p))
    for a, d in dev_links:
        if a is not None and d is not None:
            by_app_d.setdefault(a, set()).add(d)
    for a, ps in by_app_p.items():
        for p in ps:
            for d in by_app_d.get(a, ()):
                parent[find(("p", p))] = find(("d", d))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ps = [m[1] for m in members if m[0] == "p"]
        ds = [m[1] for m in members if m[0] == "d"]
        for p in ps:
            out[p] = (min(ps), len(set(ps)), len(set(ds)))
    return out


def test_small_graph_with_chains_orphans_and_lonely_publishers(spark):
    # Made-up links: a chain through two games, orphan ids -1 and 0, a NULL
    # listing, and publishers whose games have no developer.
    pubs = [(1, 10), (2, 10), (2, 11), (3, 12), (4, 13), (5, -1), (None, 14), (6, 15), (6, 16)]
    devs = [(1, 100), (2, 101), (3, 101), (5, 0), (7, 102), (6, None)]
    df = studio_components(
        spark.createDataFrame(pubs, "appid BIGINT, publisher_id BIGINT"),
        spark.createDataFrame(devs, "appid BIGINT, developer_id BIGINT"),
    )
    got = {r.publisher_id: (r.component_id, r.n_publishers, r.n_developers) for r in df.collect()}
    assert got == brute_components(pubs, devs)
    assert got[10] == (10, 3, 2) and got[13] == (13, 1, 0) and got[15] == (15, 1, 0)


def test_catalog_components_match_union_find(spark, medium_dir):
    df = reports.studio_components(spark, medium_dir)
    pubs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/application_publishers.parquet").collect()]
    devs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/application_developers.parquet").collect()]
    got = {r.publisher_id: (r.component_id, r.n_publishers, r.n_developers) for r in df.collect()}
    assert df.count() == len(got)
    assert got == brute_components(pubs, devs)


def test_large_ids_stay_exact(spark):
    big = 1 << 62
    pubs, devs = [(1, big + 1), (2, big + 2), (3, big + 3)], [(1, 5), (2, 5), (3, big + 1)]
    df = studio_components(
        spark.createDataFrame(pubs, "appid BIGINT, publisher_id BIGINT"),
        spark.createDataFrame(devs, "appid BIGINT, developer_id BIGINT"),
    )
    assert sorted(map(tuple, df.collect())) == [(big + 1, big + 1, 2, 1), (big + 2, big + 1, 2, 1), (big + 3, big + 3, 1, 1)]
