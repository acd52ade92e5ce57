"""Secrets in documents, found once per content and rule version.

A ledger keeps what every rule version found in every blob, a blob being a text
addressed by its SHA-256. A scan reads only the blobs and rule versions that the
ledger lacks and then joins the findings back to all documents with that text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.session import new_run_dir
from rosterhouse.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``value`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               value=2, shortest=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key is what stands between its BEGIN and END lines, if those are header lines
# and lines of base64. Without an END, only long base64 counts: a text that merely
# mentions a BEGIN line keeps its prose.
_BREAK = r"[ \t]*+(?:\r?\n[ \t]*+)++"
_HEADER = r"[A-Za-z][A-Za-z0-9-]*+:[^\r\n]*+"
_END = r"-----END [A-Z ]*+-----"
PRIVATE_KEY = (rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?:{_BREAK}(?:{_HEADER}|[A-Za-z0-9+/=]++))*+{_BREAK}{_END}"
               rf"|(?:(?:{_BREAK}{_HEADER})*+(?:\s*+[A-Za-z0-9+/]{{40,}}+={{0,2}}+)++"
               rf"(?:\s*+[A-Za-z0-9+/=]*+\s*+{_END}|{_BREAK}[A-Za-z0-9+/]{{12,}}+={{0,2}}+)?+)?+)")
RULES = BASE_RULES + (SecretRule("private_key", PRIVATE_KEY, version=2),)

# Findings of at most this many spans (some 50 bytes each) are sent to all tasks; more meet the documents by shuffle.
SPANS_SENT = 1_000_000

LEDGER = "blob binary, rules array<string>, spans array<struct<start:int, end:int, rule:string>>"
NO_SPANS = "cast(array() AS array<struct<start:int, end:int, rule:string>>)"

# Matches folded at a time. Each step copies what the fold holds, so one fold over
# all matches of a long text would take time by the square of their number.
RUN = 256


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _fold_in_runs(items: Column, start: Column, run: Callable[[Column, Column], Column]) -> Column:
    """Folds a non-empty array by runs: ``run`` takes what was seen and the next items."""
    # A lambda's argument is computed once, an expression inside the lambda at every step.
    return F.transform(F.array(items), lambda all_items: F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / RUN).cast("int")), start,
        lambda seen, i: run(seen, F.slice(all_items, i * RUN + 1, RUN))))[0]


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """Where the rule matches, in code points from 0 with an exclusive end."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))

    def step(seen: Column, m: Column) -> Column:
        begin = seen["at"] + F.length(m["gap"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule"))
        # The text after the last match has no match of its own: its end is null and never read.
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.shortest, F.concat(seen["spans"], F.array(span)))
                        .otherwise(seen["spans"]).alias("spans"))

    def run(seen: Column, some: Column) -> Column:
        return F.aggregate(some, F.struct(seen["at"].alias("at"), F.expr(NO_SPANS).alias("spans")), step,
                           lambda new: F.struct(new["at"].alias("at"), F.concat(seen["spans"], new["spans"]).alias("spans")))

    return F.when(text.rlike(rule.pattern), _fold_in_runs(matches, start, run)["spans"]).otherwise(F.expr(NO_SPANS))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER).parquet(ledger) if known else None


def update_ledger(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scans what the ledger lacks of the texts of ``docs``, appends it and returns the ledger."""
    spark = docs.sparkSession
    blobs = docs.select(_text().alias("text")).groupBy(_blob(F.col("text")).alias("blob")).agg(F.first("text").alias("text"))
    asked, known = F.array(*[F.lit(r.key) for r in rules]), _read_ledger(spark, ledger)
    if known is None:
        todo = blobs.withColumn("rules", asked)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        todo = (blobs.join(seen, "blob", "left")
                     .withColumn("rules", F.when(F.col("seen").isNull(), asked).otherwise(F.array_except(asked, "seen")))
                     .where(F.size("rules") > 0))
    spans = F.concat(*[F.when(F.array_contains("rules", r.key), rule_spans(F.col("text"), r)).otherwise(F.expr(NO_SPANS))
                       for r in rules])
    todo.select("blob", "rules", spans.alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def with_secrets(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, keep: str = "*") -> DataFrame:
    """(row, spans) of every document: its columns (or only ``keep``), and its secrets by start and order of the rules.

    A span is (start, place of its rule, end, kind). Null texts count as empty and
    have no secrets. Rows with equal texts share one scan and get the same spans.
    """
    current = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    findings = (update_ledger(docs, ledger, rules).where(F.size("spans") > 0)
                .select("blob", F.explode("spans").alias("span"))
                .withColumn("rank", current[F.col("span.rule")]).where("rank IS NOT NULL")
                # A set, as two scans at the same time may both have appended a blob.
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                    "span.start", "rank", "span.end", F.get(kinds, F.col("rank")).alias("kind")))).alias("spans")))
    findings = stored(findings, "secret-findings")
    if (findings.agg(F.sum(F.size("spans"))).first()[0] or 0) <= SPANS_SENT:
        findings = F.broadcast(findings)
    rows = docs.select(F.struct(keep).alias("row"), _blob(_text()).alias("blob"))
    nothing = F.expr("cast(array() AS array<struct<start:int, rank:int, end:int, kind:string>>)")
    return rows.join(findings, "blob", "left").select("row", F.coalesce("spans", nothing).alias("spans"))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    none = F.expr("cast(array() AS array<string>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    # ``rest`` is the text from ``at`` to the last span of the run.
    def step(seen: Column, s: Column) -> Column:
        pieces = F.concat(seen["out"], F.array(F.substr(seen["rest"], F.lit(1), s["start"] - seen["at"]), F.lit(mark)))
        end = F.greatest(seen["at"], s["end"])
        return F.struct(end.alias("at"), F.when(s["start"] >= seen["at"], pieces).otherwise(seen["out"]).alias("out"),
                        F.substr(seen["rest"], end - seen["at"] + 1).alias("rest"))

    def run(seen: Column, some: Column) -> Column:
        last = F.array_max(F.transform(some, lambda s: s["end"]))
        rest = F.substr(text, seen["at"] + 1, F.greatest(F.lit(0), last - seen["at"]))
        return F.aggregate(some, F.struct(seen["at"].alias("at"), none.alias("out"), rest.alias("rest")), step,
                           lambda new: F.struct(new["at"].alias("at"), F.concat(seen["out"], new["out"]).alias("out")))

    pieces = F.transform(F.array(_fold_in_runs(spans, start, run)), lambda seen: F.concat(
        F.array_join(seen["out"], ""), F.substr(text, seen["at"] + 1)))[0]
    return F.when(F.size(spans) == 0, text).otherwise(pieces)


def redacted_documents(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; null texts stay null and repeated rows stay."""
    found = with_secrets(docs, ledger, rules)
    text = redacted(F.col("row.text"), F.col("spans"))
    return found.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def secret_digests(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: counts by kind, a digest of the base rules' spans and the list of all spans."""
    # Without the texts: they would be shuffled if the findings are too many to send.
    found = with_secrets(docs, ledger, keep="doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("row.doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets of all documents, scanned into a ledger of their own."""
    return secret_digests(read_table(spark, sf_dir, "documents"), new_run_dir(spark, "secret-ledger"))
