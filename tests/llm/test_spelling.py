import re
from collections import Counter
from zlib import crc32

import numpy as np

from rosterhouse.llm.spelling import near_words, prefix_and_pivots, spelling_variants
from tests.llm.rows import TEXTS, documents, expected, tuples, with_clashing_columns


def word_list(docs):
    total = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            total[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}


def near(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] if len(a) == len(b) else a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants(words):
    form, rows = {}, []
    for w in words:
        close = [v for v in words if abs(len(v) - len(w)) < 2 and near(w, v)]
        best = min(close, key=lambda v: (-words[v], v), default=None)
        form[w] = (best if best and words[best] >= 2 * words[w] else None, len(close))
    for w, (f, n_near) in form.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        rows.append((w, f, root, words[w], n_near, words[f] if f else None))
    return rows


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    letters = list("aabbé×")
    words = ["".join(rng.choice(letters, rng.integers(4, 9))) for _ in range(250)] + ["aaaaaa", "aaaaa", "aaaaaaa", "аaaaaa", "ababababa"]
    texts = [" ".join(rng.choice(words, 400, p=np.arange(1, 256) / 32640)) for _ in range(40)]
    texts += TEXTS + [texts[0].upper(), "q" * 100_000 + " " + "q" * 99_999, "Q" * 100_000, "q" * 100_000 + "-" + "q" * 100_000]
    docs = with_clashing_columns(documents(spark, texts), "word", "n", "key", "near")
    want = variants(word_list([(r.doc_id, r.text) for r in docs.collect()]))
    assert sum(r[1] is not None for r in want) > 50 and max(len(r[0]) for r in want) == 100_000
    assert tuples(spelling_variants(docs)) == expected(want)


def test_pivots_are_disjoint_and_cheapest():
    rng = np.random.default_rng(9)
    for _ in range(300):
        word = "".join(rng.choice(list("abc"), rng.integers(5, 12)))
        grams = [word[i:i + 2] for i in range(len(word) - 1)]
        counts = {g: int(rng.integers(1, 50)) for g in set(grams)}
        ranks = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
        prefix, ((_, i), (_, j)) = prefix_and_pivots(word, ranks, counts)
        assert len(prefix) >= 3 and j - i >= 2
        places = [p for _, p in prefix]
        assert counts[grams[i]] + counts[grams[j]] == min(counts[grams[a]] + counts[grams[b]] for a in places for b in places if b - a >= 2)


def test_no_words(spark):
    assert spelling_variants(documents(spark).limit(0)).count() == 0
    assert spelling_variants(documents(spark, [None, "", "one two three"])).where("n > 3").count() == 0


def test_word_tables_are_not_broadcast(spark):
    """Not even a short word list: its index is many times as large as Spark expects."""
    words = spark.createDataFrame([("colour", 9), ("color", 3), ("house", 4)], "word string, n long")
    found = spelling_variants(documents(spark, ["colour colour colour color color color house house house"]))
    for table in (near_words(words), found):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
