import corpus_pipeline
from promptframe.llm import bpe, queries


def test_every_stage_takes_effect(spark, scratch):
    words = [f"word{i}" for i in range(3000)]
    text = lambda i, n=60: " ".join(words[i:i + n])
    texts = [text(0), text(0).replace(" ", "  "), text(100, 800), text(100, 800) + " end", "too short", None] + [text(900 + 60 * i) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {0: 34, 1: 33, 2: 32}
    now = docs
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        now = stage(spark, now, scratch)
        assert now.columns == docs.columns
        if n in kept:
            assert now.count() == kept[n]
        now.write.parquet(f"{scratch}/{n}")
        now = spark.read.parquet(f"{scratch}/{n}")
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.count() == now.count() > 40
    decoded = bpe.with_text(tokens.select("doc_id", "ids"), queries.tokenizer_file("byte_bpe_50k.json"))
    assert sorted(decoded.select("doc_id", "text").collect()) == sorted(now.select("doc_id", "text").collect())
