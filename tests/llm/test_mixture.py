from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterhouse.llm.mixture import apportion, document_shares, mixed_documents
from tests.llm import brute
from tests.llm.rows import PROSE, TEXTS, documents, tuples, with_clashing_columns


def test_sources_meet_their_targets(spark):
    docs = with_clashing_columns(documents(spark, TEXTS * 3), "size", "place", "shard", "name", "copies", "blocks")
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(brute.words(r.text))
    targets = brute.targets(sizes)
    rows = document_shares(docs).collect()
    assert len(rows) == docs.count()
    by_target = {(round(t, 6), sizes[s]): s for s, t in targets.items()}
    taken = Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[by_target[round(r.target, 6), r.source_size]] += r.taken
    assert all(abs(taken[s] - t) <= 20 for s, t in targets.items())
    assert tuples(document_shares(docs.repartition(5))) == tuples(document_shares(docs))


@pytest.mark.parametrize("votes, seats", [
    ({"a": 53, "b": 24, "c": 23}, 7), ({"a": 1, "b": 1, "c": 1}, 2), ({"a": 9000, "b": 1, "c": 0}, 50),
    ({f"p{i}": 10 + i * i for i in range(30)}, 17), ({"a": 5, "b": 7}, 0)])
def test_seats_go_to_the_highest_quotients(spark, votes, seats):
    df = spark.createDataFrame([(0, k, v, seats) for k, v in votes.items()], "g int, item string, votes long, seats long")
    got = {r.item: r.blocks for r in apportion(df, ["g"], [F.col("item")], "votes", "seats").collect()}
    want = brute.sainte_lague(votes, seats)
    assert sorted(got.values()) == sorted(want.values())
    assert all(abs(got[k] - want[k]) <= 1 for k in votes)  # ties may fall either way


def test_mixed_texts_hold_the_words_taken(spark):
    docs = documents(spark, [PROSE * n for n in range(1, 20)])
    shares, mixed = document_shares(docs), mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(brute.words(r.text)) for r in mixed.collect())
    assert words == shares.agg(F.sum("taken")).first()[0]
    originals = {r.text for r in docs.collect()}
    assert all(any((t or "").startswith(r.text or "") for t in originals) for r in mixed.collect())


def test_empty_and_wordless_tables(spark):
    docs = documents(spark)
    assert document_shares(docs.limit(0)).count() == 0
    rows = document_shares(documents(spark, ["", None]).where("text IS NULL OR text = ''")).collect()
    assert rows and all(r.size == r.taken == 0 and r.target == 0 for r in rows)
