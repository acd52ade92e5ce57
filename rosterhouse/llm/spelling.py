"""Spelling variants of the words of a corpus, found with pivotal bigrams.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Each word's bigrams are ordered by rarity; its prefix is its three rarest.
Two of them that share no letter are its pivots, and one changed letter can spoil
only one of the two. So of two near words, the one whose prefix ends earlier in the
order has a pivot in the other's prefix, at most one position away.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.storage import release, stored
from rosterhouse.sources.tables import read_table

MIN_LETTERS, MIN_COUNT = 5, 3
# A form is at least this many times as frequent as its variant.
TIMES = 2
# One of this many runs of a document loses a letter.
DROPPED = 97
# Letters are ASCII letters and U+00C0 to U+00FF; A-Z are lowered, all else separates.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
# Different words a task counts before it hands them on.
HELD = 1_000_000


def runs(text: str | None) -> list[bytes]:
    """The runs of letters of a text, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def with_dropped_letters(found: list[bytes], doc_id: int | None) -> dict[bytes, tuple[bytes, int]]:
    """Runs that lose a letter in this document: what is left of each, and how often it occurs.

    The checksum h of ``doc_id:run`` decides: if it is divisible by 97, the letter
    h % length goes. It is the same for every occurrence within a document.
    """
    distinct = list(set(found))
    start = crc32(b"%d:" % doc_id if doc_id is not None else b":")
    utf8 = (w if w.isascii() else w.decode("latin-1").encode() for w in distinct)
    sums = np.fromiter(map(crc32, utf8, repeat(start)), np.int64, len(distinct))
    hit = np.flatnonzero(sums % DROPPED == 0)
    counts = Counter(found) if len(hit) else {}
    places = {distinct[i]: int(sums[i]) % len(distinct[i]) for i in hit}
    return {w: (w[:at] + w[at + 1:], counts[w]) for w, at in places.items()}


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): every word of at least five letters and how often it occurs, if three times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(w.decode("latin-1"), n) for w, n in total.items() if n and len(w) >= MIN_LETTERS]
            total.clear()
            return pa.record_batch([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())],
                                   names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = runs(text.as_py())
                total.update(found)
                for word, (left, n) in with_dropped_letters(found, doc_id).items():
                    total[word] -= n
                    total[left] += n
                if len(total) > HELD:
                    yield counted()
        yield counted()

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def bigram_counts(words: DataFrame) -> dict[str, int]:
    """How many times each bigram occurs in the list of words. There are at most 90 * 90."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for w in batch.column(0).to_pylist():
                total.update(map(str.__add__, w, w[1:]))
        yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["gram", "n"])

    found = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n"))
    return dict(map(tuple, found.collect()))


def prefix_and_pivots(word: str, ranks: dict[str, int], counts: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The three rarest bigrams of a word, with all that tie with the third, and its pivots; both as (rank, position).

    The pivots are the two bigrams of the prefix that share no letter and are
    rarest together. Going from left to right, each bigram is paired with the rarest
    that ends before it.
    """
    grams = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(word, word[1:]))]
    last = sorted(grams)[2][0]
    prefix = [g for g in grams if g[0] <= last]
    cost = lambda g: counts[word[g[1]:g[1] + 2]]
    best, pivots, before, passed = None, [], None, 0
    for gram in prefix:
        while prefix[passed][1] <= gram[1] - 2:
            if before is None or cost(prefix[passed]) < cost(before):
                before = prefix[passed]
            passed += 1
        if before and (best is None or cost(before) + cost(gram) < best):
            best, pivots = cost(before) + cost(gram), [before, gram]
    return prefix, pivots


def halves(word: str) -> set[tuple[int, str]]:
    """Parts of which near words share one: first or second halves, as long as those of the shorter word.

    Of two words that differ in one letter, the letter is in one half and the other is the same.
    """
    return {half for n in (len(word), len(word) - 1) for half in ((n, word[:n // 2]), (-n, word[len(word) - (n + 1) // 2:]))}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of near words, in both orders; a pair may come up repeatedly.

    Pivots are looked up in the prefixes together with a half of the word, so that a
    bigram shared by very many words makes no large group. All joins of words are merge
    joins: Spark takes the size of the index for that of the short word list and would
    otherwise send the whole index through the driver.
    """
    counts = bigram_counts(words)
    ranks = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def index(pivots: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, rows, last, low, high = [], [], [], [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    prefix, chosen = prefix_and_pivots(word, ranks, counts)
                    spans: dict[int, list[int]] = {}
                    for rank, at in chosen if pivots else prefix:
                        spans.setdefault(rank, [at, at])[1] = at
                    end = max(prefix)[0]
                    for n, half in halves(word):
                        for rank, span in spans.items():
                            keys.append(xxhash.xxh64_intdigest(f"{rank} {n} {half}") - (1 << 63))
                            rows.append(i)
                            last.append(end)
                            low.append(span[0])
                            high.append(span[1])
                yield pa.record_batch([pa.array(keys, pa.int64()), *(c.take(pa.array(rows, pa.int64())) for c in batch.columns),
                                       *(pa.array(c, pa.int32()) for c in (last, low, high))],
                                      names=["key", "word", "n", "last", "low", "high"])
        return run

    schema = "key long, word string, n long, last int, low int, high int"
    a, b = (words.select("word", "n").mapInArrow(index(pivots), schema).alias(name) for pivots, name in ((True, "a"), (False, "b")))
    near = a.join(b.hint("merge"), F.expr("a.key = b.key AND a.last <= b.last AND a.low <= b.high + 1 AND b.low <= a.high + 1 "
                            "AND a.word <> b.word AND levenshtein(a.word, b.word, 1) = 1"))
    one, other = (F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"),
                           F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba"))
    return near.select(F.explode(F.array(one, other)).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word ends.

    ``forms`` holds (word, form) of every word that has one. A form is at least twice
    as frequent as its word, so chains are short and never close. Each round joins
    every word to the end that its own end has reached, which doubles the steps.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        seen = Observation()
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = ends.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = longer.observe(seen, F.count("next").alias("moved")).select("word", "root")
        before, ends = ends, stored(longer, "spelling")
        release(before)
        if not seen.get["moved"]:
            return ends


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of a corpus, each with the more frequent word that it may be a variant of.

    Per word: word, form (the most frequent near word, if it is at least twice as
    frequent; of equals the first in code-point order), root (where the chain of forms
    ends; the word itself without a form), n (occurrences), n_near and form_n.

    Null and empty texts have no words; repeated rows count each time, and a null
    doc_id counts as empty text. Other columns are ignored, and an empty table gives no rows.
    """
    words = stored(word_counts(docs), "spelling")
    near = near_words(words).groupBy("word", "n").agg(
        F.count_distinct("near").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("top"))
    frequent = F.col("top.near_n") >= TIMES * F.col("n")
    near = stored(near.select("word", "n_near", F.when(frequent, F.col("top.near")).alias("form"),
                              F.when(frequent, F.col("top.near_n")).alias("form_n")), "spelling")
    ends = roots(near.where("form IS NOT NULL"))
    return words.join(near.hint("merge"), "word", "left").join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, sf_dir, "documents"))
