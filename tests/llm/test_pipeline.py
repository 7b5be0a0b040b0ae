"""The stages of the corpus pipeline on a small folder of documents."""

from corpora import prose

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_texts(spark, make_docs, tmp_path):
    texts = [prose(i, 150) for i in range(60)]
    near = texts[0].replace(texts[0].split()[70], "changed", 1)
    junk = "BUY NOW$$ ##1 <2> " * 40
    rows = [*enumerate(texts), (100, texts[3] + "  "), (101, near), (102, junk), (103, None)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, str(tmp_path))
    ids = {r["doc_id"] for r in good.collect()}
    assert good.columns == docs.columns and set(range(60)) <= ids and 102 not in ids
    single = stages["exact_copies"](spark, good, str(tmp_path))
    assert single.columns == docs.columns
    assert {r["doc_id"] for r in single.collect()} == ids - {3}  # the copy has more characters
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert {r["doc_id"] for r in found.collect()} >= (set(range(1, 60)) - {3}) | {100}
