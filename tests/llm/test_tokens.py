import random
from collections import Counter

import numpy as np

from rosterhouse.llm.lengths import length_report
from rosterhouse.llm.tokens import ByteBpe, encoded_documents, encoding_digests, read_ranks, safe_pieces, token_counts
from tests.llm import brute
from tests.llm.rows import TEXTS, documents, expected, tuples, with_clashing_columns

BPE = ByteBpe(read_ranks())


def test_pieces_give_the_ids_of_the_whole_text():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a", "Zo", " ", "  ", "\n", "'s", "9", "é", "東", " ", "\x1c", "!", "\t", "🙂"]) for _ in range(300))
        assert "".join(safe_pieces(text, 7)) == text
        assert BPE.encode(text, piece_chars=7) == BPE.encode(text)


def test_long_runs_of_white_space():
    for space in (" ", "\n", "\u3000 "):
        run = space * 70_000
        for text in (run, f"a{run}", f"{run}b c", f"a {run}1{run}\nb"):
            assert BPE.encode(text) == BPE.encode(text, piece_chars=len(text))  # the second splits by the pattern alone
        text = f"some{space * 1_500_000}words"
        assert BPE.decode(BPE.encode(text)) == text.encode()


def test_documents_round_trip(spark):
    docs = with_clashing_columns(documents(spark, TEXTS + ["a long text. " * 30_000]), "token_ids", "decoded")
    want = []
    for r in docs.collect():
        ids = BPE.encode(r.text or "")
        want.append((r.doc_id, len(ids), brute.sha(" ".join(map(str, ids))), brute.sha(r.text or "")))
    assert tuples(encoding_digests(docs, read_ranks())) == expected(want)
    assert encoded_documents(docs, read_ranks()).columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    assert encoding_digests(docs.limit(0), read_ranks()).count() == 0


def test_length_report_answers_every_limit(spark):
    counts = token_counts(documents(spark), read_ranks())
    lengths = np.array([r.n_tokens for r in counts.collect()] + [5000, 5000, 1024, 1023])
    report = length_report(spark.createDataFrame([(int(n),) for n in lengths] + [(None,)], "n_tokens long")).collect()
    assert {r.n_tokens: r.documents for r in report} == dict(Counter(lengths.tolist()))
    for r in report:
        assert r.total_tokens == lengths.sum() and r.longer_documents == (lengths > r.n_tokens).sum()
        assert r.truncated_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert abs(r.quantile - (lengths <= r.n_tokens).mean()) < 1e-12
    assert length_report(counts.limit(0)).count() == 0
