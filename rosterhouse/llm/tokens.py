"""Byte-level BPE: token ids of documents and the bytes that ids stand for."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterhouse.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 65_536
# Rows whose ids are held at a time while a batch is encoded.
ROWS = 512

# No match of the split pattern runs from a letter, digit or sign into white space.
SAFE_BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}!-~])(?=[ \n])")

# The splitting engine fails on runs of white space from about a million characters.
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{65536,}")


class ByteBpe:
    """An encoding given by the content of a rank file, one base64 token and its rank per line."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
        """Ids of the whole text, the same as encoding it in one go."""
        if len(text) <= piece_chars:
            return self._encoding.encode_ordinary(text)
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            # One match of the split pattern, but for the last character if a word follows.
            end = run.end() - (run.end() < len(text))
            ids += self._encode_pieces(text[start:run.start()], piece_chars)
            ids += self._encoding._encode_single_piece(text[run.start():end])
            start = end
        return ids + self._encode_pieces(text[start:], piece_chars)

    def _encode_pieces(self, text: str, piece_chars: int) -> list[int]:
        return [i for piece in safe_pieces(text, piece_chars) for i in self._encoding.encode_ordinary(piece)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cuts a text where the split pattern always ends a match; text without such a place stays whole."""
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_BOUNDARY.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@cache
def _bpe(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file, read where the job starts; the tasks get it with their code."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encoded_documents(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """``docs`` without its text, with ``token_ids`` and, if asked for, the ``decoded`` bytes.

    Null texts count as empty and have no ids. Columns of ``docs`` named like the
    new ones are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("text", "token_ids", "decoded")],
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [*kept.columns[:-1], "token_ids", *["decoded"] * decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = [bpe.encode(t.as_py()) for t in batch.column(batch.num_columns - 1)]
                columns = [*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array(map(bpe.decode, ids), pa.binary()))
                yield pa.record_batch(columns, names=names)

    schema = kept.drop("text").schema.add("token_ids", T.ArrayType(T.IntegerType()))
    return kept.mapInArrow(encode, schema.add("decoded", "binary") if decode else schema)


def token_counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(n_tokens) of every document; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            counts = [len(bpe.encode(t.as_py() or "")) for t in batch.column(0)]
            yield pa.record_batch([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of tokens, a digest of the ids and one of the bytes they decode to."""
    return encoded_documents(docs.select("doc_id", "text"), ranks, decode=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes all documents and decodes them again."""
    return encoding_digests(read_table(spark, sf_dir, "documents"), read_ranks())
