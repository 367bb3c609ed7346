"""What the corpus pipeline keeps, drops and writes."""

import os

import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm.packing import sequences
from roadwatch.session import workspace


def test_pipeline_drops_copies_and_keeps_whole_texts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    # Made for the test: each text once more, with a word at its end that does not matter.
    copies = docs.where("length(text) > 200").withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn(
        "text", F.concat("text", F.lit(" again")))
    folder = workspace(spark, "test-corpus")
    docs.unionByName(copies).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.read.parquet(os.path.join(sf0001, "labels.parquet")).write.parquet(os.path.join(folder, "labels.parquet"))

    packed = corpus_pipeline.run(spark, folder)
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    pieces = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces[r["doc_id"]] = pieces.get(r["doc_id"], b"") + r["ids"]
    assert len(texts) / 2 < len(pieces) and set(pieces) <= set(texts)

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, ids in pieces.items():
        numbers = memoryview(ids).cast("I").tolist()
        assert numbers[-1] == 0
        assert library.decode(numbers[:-1], skip_special_tokens=False) == texts[doc_id]
    longest = sequences(packed).agg(F.max(F.octet_length("ids"))).first()[0]
    assert longest <= 4 * 2048
