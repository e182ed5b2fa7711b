"""The pipeline's stages on made-up documents."""

import corpus_pipeline
from fleetlens.llm.common import stored


def test_stages_take_effect(spark):
    prose = lambda k: "\n".join(f"Sentence {i} tells number {k * i} and then word{i * k} of the story ends." for i in range(12))
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " More."), (4, prose(3) + "\nWrite to some.body@mail.example.com today."),
            (5, "a | b | " * 60), (6, "short."), (None, None), (4, prose(5))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, ""), "test-stage")
        kept[name] = sorted(r.doc_id for r in docs.collect())
        if name != "packing":
            assert docs.columns == columns and all(r.n_chars == len(r.text) for r in docs.collect())
        if name == "personal data":
            assert any("Write to <email> today." in r.text for r in docs.collect())
    assert kept == {"quality rules": [1, 2, 3, 4, 4], "exact dedup": [1, 3, 4, 4], "near-copy join": [1, 4, 4], "personal data": [1, 4, 4], "packing": [1, 4, 4]}
