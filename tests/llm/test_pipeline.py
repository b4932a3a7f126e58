"""The corpus pipeline over small tables made up for the test."""

import numpy as np

import corpus_pipeline
from sparkyard.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "ten", "sal", "vor"], 3)) for _ in range(n))


def run(spark, texts: list[str | None]):
    folder = shared_dir(spark, "pipeline_input")
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_copies_and_empty_texts_go_and_the_rest_is_packed(spark):
    clean = [prose(i, 80) for i in range(30)]
    rows = run(spark, [*clean, clean[0], clean[1] + " more", None, "", "12 !"])
    kept = {r.doc_id for r in rows}
    assert set(range(2, 30)) <= kept <= set(range(32)) and len(kept & {0, 30}) == len(kept & {1, 31}) == 1


def test_an_empty_table(spark):
    assert run(spark, []) == []
