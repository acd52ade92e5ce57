import numpy as np
import pytest

from rosterhouse.llm.links import connected_components, spanning_links
from rosterhouse.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_documents
from tests.llm import brute
from tests.llm.rows import PROSE, TEXTS, documents, expected, tuples, with_clashing_columns


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_equals_the_plain_one(text):
    assert fingerprint(None if text is None else text.encode()) == brute.fingerprint(text)


def test_groups_equal_brute_force(spark):
    docs = with_clashing_columns(documents(spark, TEXTS + [PROSE * 40 + "End.", PROSE * 40]), "bits", "root", "fingerprint")
    rows = [(r.doc_id, brute.fingerprint(r.text)) for r in docs.collect()]
    root = brute.components({f for _, f in rows}, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, f in rows:
        if i is not None:
            first[root[f]] = min(first.get(root[f], i), i)
    got = near_duplicate_documents(docs)
    assert tuples(got, "doc_id", "fingerprint", "component_id") == expected(
        (i, f"{f:016x}", first.get(root[f])) for i, f in rows)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 12, dtype=np.int64)
    values = {int(s) for s in seeds}
    for s in seeds:  # chains of copies, each one or two bits from some other
        near = [int(s)]
        for _ in range(20):
            near.append(near[rng.integers(len(near))] ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))))
        values |= set(near)
    bits = spark.createDataFrame([(v,) for v in values], "bits long")
    links = fingerprint_links(bits, tile=16)
    assert links.count() < 6 * len(values)
    found = {r.node: r.root for r in connected_components(links).collect()}
    truth = brute.components(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == truth


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(7, 7), (None, 3), (200, 200)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
    assert connected_components(links.limit(0)).count() == 0


def test_a_dense_block_needs_few_links():
    nodes = np.arange(300)
    tails, heads = spanning_links(np.ones((300, 300), bool), nodes, nodes)
    assert len(tails) <= 600 and set(heads) | set(tails) == set(nodes)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [PROSE, PROSE, PROSE + " ", "Quite another text stands here today."])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Two texts share the id 1; only the one that repeats no other stays. The last stands for the null text.
    assert tuples(kept, "doc_id", "text") == expected(
        [(0, PROSE), (1, "Another text under a known id."), (3, "Quite another text stands here today."), (None, None)])
    assert drop_near_duplicates(docs.limit(0)).count() == 0
