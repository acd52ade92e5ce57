import numpy as np

from rosterhouse.llm.quality import FEATURES, RIDGE, fit, good_documents, rising_curve, score_documents, statistics
from tests.llm.rows import PROSE, documents, with_clashing_columns

WORDS = PROSE.lower().replace(".", "").split()


def corpus(spark, n=900):
    """Plain sentences labelled 1; symbol noise and repeated words labelled 0."""
    rng = np.random.default_rng(5)
    texts, labels = [], []
    for i in range(n):
        words = rng.choice(WORDS, int(rng.integers(5, 80))).tolist()
        kind = i % 4
        texts.append("$$$ ".join(words) if kind == 0 else " ".join(words[:1] * 40) if kind == 1 else " ".join(words).capitalize() + ".")
        labels.append((i, int(kind > 1)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus(spark)
    scores = score_documents(with_clashing_columns(docs, "stats", "score", "quality", "fold"), labels.unionAll(labels.limit(3)))
    assert scores.count() == docs.count()
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_labels_of_held_out_documents_do_not_matter(spark):
    docs, labels = corpus(spark, 300)
    turned = labels.selectExpr("doc_id", "if(crc32(cast(doc_id AS string)) % 5 = 0, 1 - quality, quality) AS quality")
    both = [{(r.doc_id, round(r.score, 6)) for r in score_documents(docs, x).collect()} for x in (labels, turned)]
    assert both[0] == both[1]


def test_tables_without_labels_or_rows(spark):
    docs, labels = corpus(spark, 20)
    assert {r.score for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels).count() == 0


def test_filter_keeps_rows_whole(spark):
    docs, labels = corpus(spark)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("text LIKE '%$$$%$$$%'").count() < 10 and kept.where("text LIKE '%.'").count() > 430


def test_curve_rises():
    x, y = rising_curve(np.arange(5.0), np.array([0, 2, 1, 3, 4.0]), np.full(5, 4.0))
    assert (np.diff(y) > 0).all() and (np.diff(x) > 0).all()
    assert np.allclose(y, [0, 3 / 8, 3 / 4, 1])


def test_fit_equals_a_direct_solution(spark):
    docs, labels = corpus(spark, 400)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = [(statistics(texts[r.doc_id].encode()).tolist(), r.quality, r.doc_id % 5) for r in labels.collect()]
    model = fit(spark.createDataFrame(rows, "stats array<double>, quality int, fold int").repartition(5))
    used = [(s, q) for s, q, fold in rows if fold > 1]
    z, y = model.features(np.array([s for s, _ in used])), np.array([q for _, q in used], float)
    penalty = np.diag([np.sqrt(RIDGE * len(used))] * FEATURES + [np.sqrt(1e-9)])
    direct = np.linalg.lstsq(np.vstack([z, penalty]), np.concatenate([y, np.zeros(FEATURES + 1)]), rcond=None)[0]
    assert np.allclose(z @ model.weights, z @ direct, atol=1e-6)


def test_very_long_text_is_scored(spark):
    docs, labels = corpus(spark, 60)
    long = spark.createDataFrame([(10_000, PROSE * 20_000)], "doc_id long, text string")
    assert score_documents(docs.select("doc_id", "text").unionAll(long), labels).where("doc_id = 10000 AND score >= 0").count() == 1
