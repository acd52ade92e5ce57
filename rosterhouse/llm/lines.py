"""Quality rules applied line by line before a document is judged."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document is rejected once more than this part of its words stood in removed lines.
MAX_REMOVED = 0.5

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# A line of prose ends with one of these, closing quotes and brackets aside.
SENTENCE_END = ".!?:;…。！？"
CLOSING = "\"'”’»)]}" + SPACE
# A line without such an end is a label if it has at most so many words, or at most so
# many of which most are capitalised. Verse and headings of other kinds stay.
LABEL_WORDS, TITLE_WORDS, TITLE_SHARE = 2, 8, 0.75
# What separates the entries of a menu or a breadcrumb, and how many make a line navigation.
SEPARATORS = "|»›·•>"
MENU_SEPARATORS = 3
# Parts of a line's characters from which it is shouted or made of symbols.
MAX_CAPITALS, MAX_SYMBOLS = 0.7, 0.1
# Boilerplate phrases fail a line if they are at least this part of it: a paragraph may mention them.
MIN_BOILERPLATE = 0.05
BOILERPLATE = re.compile(
    "all rights reserved|privacy policy|terms of (?:use|service)|cookies?[ -](?:policy|settings|consent)|"
    "(?:accept|use[s]?) cookies|enable javascript|subscribe to our|sign up for|click here|"
    "released under the .{1,40} licen[cs]e|©|lorem ipsum", re.IGNORECASE)


def failed_rule(line: str) -> str | None:
    """The first rule that a line with words fails: boilerplate, navigation, symbols, capitals or punctuation."""
    if sum(len(m[0]) for m in BOILERPLATE.finditer(line)) > MIN_BOILERPLATE * len(line):
        return "boilerplate"
    if sum(map(line.count, SEPARATORS)) >= MENU_SEPARATORS:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > MAX_SYMBOLS * len(line):
        return "symbols"
    capitals = sum(map(str.isupper, line))
    if capitals > MAX_CAPITALS * (capitals + sum(map(str.islower, line))) and len(line) > 20:
        return "capitals"
    if line.rstrip(CLOSING)[-1:] not in SENTENCE_END:
        words = line.split()
        titled = sum(w[:1].isupper() for w in words)
        if len(words) <= LABEL_WORDS or len(words) <= TITLE_WORDS and titled >= TITLE_SHARE * len(words):
            return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found at least twice in the list."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = ids[:-2] * len(known) + ids[1:-1]
    if len(known) > 1 << 21:  # three ids would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, times = np.unique(pairs * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again, covered = times[place] > 1, np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= again
    return int(np.count_nonzero(covered))


def judge(text: str) -> tuple[int, int, int, int, int, bool, float, bool, str]:
    """Counts and verdict of one text; the fields are those of ``SCHEMA`` after the id."""
    words = text.encode("utf-8", "surrogatepass").split()
    n, repeats = len(words), repeated_words(words)
    seen, copies, removed, kept_lines = set(), 0, 0, []
    for line in text.split("\n"):
        if not line.strip(SPACE):
            kept_lines.append(line)
            continue
        copies += line in seen
        seen.add(line)
        if failed_rule(line) is None:
            kept_lines.append(line)
        else:
            removed += len(line.encode("utf-8", "surrogatepass").split())
    base_failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    lost = removed / n if n else 0.0
    return (n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), copies, repeats,
            base_failed, lost, not base_failed and lost <= MAX_REMOVED, "\n".join(kept_lines))


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, removed_share double, kept boolean")
TYPES = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_(), pa.string()]


def clean_by_line(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Measures of every document, its verdict and, with ``with_text``, the text without failed lines.

    Lines that fail a rule are removed first. A document is kept if the basic
    counts pass and at most half of its words were removed. Null and empty texts
    have no words and are not kept. Rows with a repeated or null doc_id get a row
    each; other columns are ignored.
    """
    schema = SCHEMA + ", cleaned_text string" * with_text
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*(judge(t.as_py() or "") for t in batch.column(1)))
                columns = [pa.array(values, kind) for values, kind in zip(found, TYPES[:len(names) - 1])]
                yield pa.record_batch([batch.column(0), *columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    return clean_by_line(read_table(spark, sf_dir, "documents"), with_text=False)
