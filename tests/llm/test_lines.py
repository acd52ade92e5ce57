from collections import Counter

from rosterhouse.llm.lines import clean_by_line
from tests.llm import brute
from tests.llm.rows import PROSE, TEXTS, documents, expected, tuples, with_clashing_columns


def plain(text):
    w, text = brute.words(text), text or ""
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if brute.words(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_measures_equal_the_plain_ones(spark):
    docs = with_clashing_columns(documents(spark, TEXTS + ["# a\n# a\n\n| b | c |\n# a"]), "kept", "n_words")
    got = clean_by_line(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert tuples(got, *columns) == expected((r.doc_id, *plain(r.text)) for r in docs.collect())
    assert got.where("kept AND base_failed").count() == 0
    assert clean_by_line(docs.limit(0)).count() == 0


def test_failed_lines_go_before_the_document_is_judged(spark):
    body = "\n".join(f"Sentence{i} tells{i} of a{i} place called {i * 7} and{i} of its{i} people." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact us | About"
    texts = [body, f"{menu}\n{body}\nAll rights reserved.", "\n".join(f"{i} {menu}" for i in range(20)), f"{PROSE.upper()} {PROSE.upper()}\n" + menu]
    rows = {r.doc_id: r for r in clean_by_line(documents(spark, texts)).where("doc_id <> 1 OR n_words > 20").collect()}
    assert rows[0].kept and rows[0].cleaned_text == body
    assert rows[1].kept and rows[1].cleaned_text == body
    assert not rows[2].kept and rows[2].cleaned_text == ""
    assert not rows[3].kept


def test_paragraphs_that_mention_boilerplate_and_verse_stay(spark):
    told = " ".join(f"Sentence{i} tells{i} of a{i} place called {i * 7} and{i} of its{i} people." for i in range(40))
    verse = "\n".join(f"and the{i} river{i} goes on{i} under{i} the moon{i}" for i in range(20))
    texts = [f"{told} They read the privacy policy first.", verse, "\n".join(f"Read our privacy policy, part {i}." for i in range(30))]
    rows = {r.doc_id: r for r in clean_by_line(documents(spark, texts)).where("n_words > 20").collect()}
    assert rows[0].kept and rows[0].cleaned_text == texts[0]
    assert rows[1].kept and rows[1].cleaned_text == verse
    assert not rows[2].kept
