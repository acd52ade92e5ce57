import os

import corpus_pipeline
from rosterhouse.llm.tokens import ByteBpe, read_ranks


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).persist()
        seen.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            texts = {r.text for r in docs.select("text").collect()}
    rejected, distinct, redacted, mixed, encoded = seen[1:]
    assert seen[0] > rejected > distinct == redacted < mixed == encoded
    bpe = ByteBpe(read_ranks())
    assert {bpe.decode(r.token_ids).decode() for r in docs.collect()} == texts
