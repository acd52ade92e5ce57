"""Small made-up documents with the oddities that real corpora have."""

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])

PROSE = "The river rises in the hills and runs west past old mills. Boats carried grain to the coast for many years.\n"
# Credentials in these texts are invented for the tests.
TEXTS = [
    PROSE, PROSE.upper(), PROSE + "Later the port closed.", None, "", " \n\t ", "one", "one two", "a b c a b c a b c",
    "naïve café 東京 🙂 tokens\x0bpage\x1cbreak", "x" * 5000, PROSE * 300,
    'password = "hunter22" and api_key:abc12 then TOKEN=secret=abcdefgh', "password=token = abcdefgh",
    "AKIA" + "Z" * 16 + " é AKIASHORT " + "0123456789abcdef" * 2, "deadbeef" * 3 + " secret: " + "deadbeef" * 4,
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en", ["b", "a", None, "ü", "b"][i % 5], len(t or "")) for i, t in enumerate(texts)]
    # A repeated row, a repeated id with another text, and rows without an id.
    rows += [rows[0], (1, "Another text under a known id.", None, "a", None), (None, PROSE, "en", "b", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df, *names):
    """Adds columns named like those an operator makes for itself."""
    for name in names:
        df = df.selectExpr("*", f"'extra' AS {name}")
    return df


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(x is None, str(x)) for x in r])


def expected(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, str(x)) for x in r])
