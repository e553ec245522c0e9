"""The corpus pipeline drops, redacts and encodes what it should, stage by stage."""

import random

import corpus_pipeline
from tests.llm.conftest import WORDS
from worklens.llm import byte_pairs


def test_stages(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n))
    clean = {i: text(90) for i in range(30)}
    item = text(30)
    rows = {**clean, 40: clean[3], 41: "too short", 42: None, 43: text(60) + " " + item + " " + text(60), 44: text(80) + " reach me at a.b@c.example"}
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns, name
        assert stage(spark, before.limit(0), str(tmp_path)).count() == 0
    left = {r.doc_id: r for r in docs.collect()}
    assert left.keys() == {*clean, 44}
    assert left[44].text.endswith("reach me at [EMAIL]") and left[44].n_chars == len(left[44].text)
    out = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert out.keys() == left.keys()
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks())
    assert coder.decode([bytes(out[i]) for i in left]) == [left[i].text.encode() for i in left]
