"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_rows_and_their_columns(spark, tmp_path):
    choose = random.Random(70)
    vocabulary = ["".join(choose.choices("abcdeghilmnoprstu", k=choose.randint(3, 8))) for _ in range(900)]

    def text(count: int) -> str:
        return " ".join(choose.choices(vocabulary, k=count))

    item, plain = text(30), [text(80) for _ in range(120)]
    toxic = [text(60) + " vilex gromp snarb vilex gromp" for _ in range(40)]
    texts = plain + toxic + [plain[0], plain[1] + " end", text(60) + " " + item, None, ""]
    # Columns that bear the names of what the stages compute.
    columns = "doc_id long, text string, lang string, source string, n_chars long, toxic int, toxicity string, passages int, kept string, removed int"
    rows = [(n, t, "en", "s", len(t or ""), n, "mine", n, "mine", n) for n, t in enumerate(texts)]
    labels = [(n, int(len(plain) <= n < len(plain) + len(toxic))) for n in range(len(plain) + len(toxic))]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Left are the plain texts and the two without any; copies, toxic texts and the benchmark passage are gone.
    assert set(got) == {*range(len(plain)), len(texts) - 2, len(texts) - 1}
    for n, row in got.items():
        assert (row.text, row.toxic, row.toxicity, row.passages, row.kept, row.removed) == (texts[n], n, "mine", n, "mine", n)
        assert row.n_tokens == len(row.token_ids)

    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
