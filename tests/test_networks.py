"""Tests comparing the graph queries with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from giftloom.analysis import networks
from tests import brute_force
from tests.helpers import as_tuples, assert_same_rows, run_spec


def reference_networks(memberships):
    """Yield the items and shared values of each connected component. Nulls do not link items."""
    edges = [
        (("item", item), ("item", item) if value is None else ("value", value))
        for item, value in memberships
    ]
    for nodes in brute_force.components(edges):
        yield [
            [node for kind, node in nodes if kind == target]
            for target in ("item", "value")
        ]


def expected_network_rows(memberships):
    return [
        (item, min(items), len(items), len(values))
        for items, values in reference_networks(as_tuples(memberships))
        for item in items
    ]


def test_event_clusters(tables):
    links = run_spec(
        "event_membership", tables.folder, "SELECT event_id, fund_id FROM result"
    )
    assert_same_rows(networks.event_clusters(*tables), expected_network_rows(links))


def test_donor_networks(tables):
    sql = "SELECT fund_id, profile_url FROM result WHERE fund_id IS NOT NULL"
    donations = run_spec("fact_donations", tables.folder, sql)
    assert_same_rows(
        networks.donor_network_components(*tables), expected_network_rows(donations)
    )


def test_relisted_fundraisers(tables):
    rows = run_spec("fundraiser_pages", tables.folder).to_pylist()
    pages = {page["fund_id"]: page for page in rows}
    sort_keys = {
        fund_id: (page["date_created"] or date.max, fund_id)
        for fund_id, page in pages.items()
    }
    match_keys = []
    for fund_id, page in pages.items():
        organizer_title = (page["organizer_name"], page["title"])
        match_keys += [
            (fund_id, page["url"]),
            (fund_id, None if None in organizer_title else organizer_title),
        ]
    expected = [
        (fund_id, min(fund_ids, key=sort_keys.get), len(fund_ids))
        for fund_ids, _ in reference_networks(match_keys)
        for fund_id in fund_ids
    ]
    assert_same_rows(networks.relisted_fundraisers(*tables), expected)


def test_centrality(tables):
    sql = """
        SELECT DISTINCT fund_id, profile_url FROM result WHERE fund_id || profile_url IS NOT NULL
    """
    edges = as_tuples(run_spec("fact_donations", tables.folder, sql))
    rows = networks.fundraiser_centrality(*tables).collect()
    assert {row.fund_id: row.donor_count for row in rows} == Counter(
        fund_id for fund_id, _ in edges
    )
    expected = brute_force.pagerank(edges) if edges else {}
    assert {row.fund_id: row.centrality for row in rows} == pytest.approx(
        expected, rel=1e-3
    )
