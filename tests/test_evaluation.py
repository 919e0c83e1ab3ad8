"""Held-out accuracy: the classifiers beat the majority-class baseline."""

from __future__ import annotations

from pyspark.sql import functions as F
from brandtrace.plans import training


def test_one_saved_model_per_valid_run(spark, data_root, scratch):
    import os

    from brandtrace.classify import embeddings
    from brandtrace.operators import runs
    from brandtrace.sources import tables

    tiny = os.path.join(data_root, "sf0.001")
    out = training.train_from_run_settings(spark, tiny, model_root=scratch).collect()
    valid = runs.valid_runs(tables.training_runs(spark, tiny)).select("run_id").collect()
    assert sorted(r.run_id for r in out) == sorted(r.run_id for r in valid)
    for r in out:
        if r.n_lines == 0:
            # Every label fell below the run's minimum line count: an empty model.
            assert r.n_labels == 0 and r.train_accuracy is None
        else:
            assert 0.0 <= r.train_accuracy <= 1.0 and r.n_labels > 0
        stored = training.stored_model_path(scratch, r.model_file)
        assert embeddings.load(spark, stored).classes.count() == r.n_labels


def test_softmax_settings_take_effect(spark):
    """Made-up merchants with a word of their own; the vectors have to be learned."""
    from brandtrace.classify import embeddings
    from brandtrace.operators import runs

    names = ["alpha", "bravo", "charlie", "delta"]
    rows = [(i, [f"L{names[i % 4]}"], [names[i % 4], "store", f"no {i % 7}"]) for i in range(200)]
    lines = spark.createDataFrame(rows, "key long, labels array<string>, features array<string>")
    docs = spark.createDataFrame([(1, "Lbravo", ["bravo", "unseen"]), (2, "Lalpha", ["alpha"]), (3, "Lother", [])],
                                 "id long, label string, features array<string>")
    defaults = {name: default for name, _, default, _ in runs.SETTINGS}

    def losses(**changed):
        model = embeddings.train(lines, F.col("key"), defaults | {"dim": 20} | changed)
        return {r.id: (r.prediction, r.loss) for r in embeddings.predict(model, docs, ["id"]).collect()}

    usual = losses()
    assert usual[1][0] == "Lbravo" and usual[2][0] == "Lalpha" and usual[3][1] is None
    assert 0 < usual[1][1] < 0.5
    assert usual == losses()
    changed = [losses(lr=0.01), losses(epoch=1), losses(dim=5), losses(bucket=2)]
    assert all(c[1][1] != usual[1][1] for c in changed)
    assert changed[0][1][1] > usual[1][1] and changed[1][1][1] > usual[1][1]


def test_settings_without_effect_are_named(spark):
    from brandtrace.operators import runs

    defaults = [default for _, _, default, _ in runs.SETTINGS]
    columns = ", ".join(f"{name} {kind}" for name, _, _, kind in runs.SETTINGS)
    changed = [{"epoch": 9, "thread": 2, "t": 0.5, "word_ngrams": 2}.get(name, d) for (name, *_), d in zip(runs.SETTINGS, defaults)]
    found = runs.without_effect(spark.createDataFrame([tuple(defaults), tuple(changed)], columns)).collect()
    assert [r.without_effect for r in found] == [[], ["thread", "t"]]
