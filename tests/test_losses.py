"""The classifier's losses: against full scans, drawn frequencies, and made-up merchants that have to be learned."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from brandtrace.classify import embeddings, losses
from brandtrace.classify.transformer import MerchantClassifier
from brandtrace.operators import runs
from brandtrace.session import Stored

LABELS = np.array([70, -4, 12, 5, 99, 31, 8])
LINES = np.array([400, 30, 30, 5, 5, 1, 200])


def test_tree_search_finds_what_a_full_scan_finds():
    tree, random = losses.Tree(LABELS, LINES), np.random.default_rng(1)
    forks, texts = random.normal(size=(len(LABELS) - 1, 8)), random.normal(size=(50, 8))
    for text in texts:
        chances = np.exp(tree.log_chance(np.repeat(text[None], len(LABELS), axis=0), LABELS, forks))
        assert abs(chances.sum() - 1) < 1e-12
        label, chance = tree.best(text, forks)
        assert label == LABELS[chances.argmax()] and abs(chance - chances.max()) < 1e-12
    who, _, _ = tree.ways(LABELS)
    turns = np.bincount(who, minlength=len(LABELS))
    assert turns[0] == 1 and turns[5] == turns.max()  # frequent labels are near, rare ones far
    assert np.isnan(tree.log_chance(texts[:1], np.array([1234]), forks)).all()
    alone = losses.Tree(LABELS[:1], LINES[:1])
    assert alone.best(texts[0], forks[:0]) == (70, 1.0)


def test_labels_are_drawn_as_often_as_they_occur():
    known = losses.Frequencies(LABELS, LINES)
    drawn = known.draw(np.random.default_rng(2), 400_000)
    for label, lines in zip(LABELS, LINES):
        assert abs((drawn == label).mean() - lines / LINES.sum()) < 0.003
    own = np.repeat(LABELS, 50)
    assert (known.draw_others(np.random.default_rng(3), own) != own).all()


NAMES = ["alpha", "bravo", "charlie", "delta"]


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up merchants with a word of their own; every tenth line belongs to two of them."""
    rows = []
    for i in range(300):
        own = [NAMES[i % 4]] + ([NAMES[(i + 1) % 4]] if i % 10 == 0 else [])
        rows.append((i, [f"L{n}" for n in own], [*own, "store", f"no {i % 7}"]))
    return spark.createDataFrame(rows, "key long, labels array<string>, features array<string>").repartition(3)


def trained(lines, *changed):
    settings = [runs.default_settings(**({"dim": 20, "epoch": 8, "lr": 0.2} | c)) for c in changed]
    numbered = lines.withColumn("run", F.explode(F.array(*map(F.lit, range(len(settings))))))
    return embeddings.train(numbered, F.col("key"), settings)


def chances(spark, models, *features):
    """{run: {(label, feature number): (best label, the label's chance)}} for every run, label and list of features."""
    docs = spark.createDataFrame([(run, f"L{name}", i, words) for run in range(len(models.settings)) for name in NAMES
                                  for i, words in enumerate(features)], "run int, label string, i int, features array<string>")
    found = {run: {} for run in range(len(models.settings))}
    for r in embeddings.predict(models, docs, ["label", "i"]).collect():
        found[r.run][r.label[1:], r.i] = r.prediction[1:], float(np.exp(-r.loss))
    return found


ALL_LOSSES = [{"loss": loss} for loss in losses.LOSSES]


def test_every_loss_learns_also_with_labels_split_over_tasks(spark, lines, monkeypatch):
    texts = [[name, "unseen"] for name in NAMES] + [["alpha", "bravo", "store"]]
    usual = chances(spark, trained(lines, *ALL_LOSSES), *texts)
    for run, loss in enumerate(losses.LOSSES):
        for i, name in enumerate(NAMES):
            best, chance = usual[run][name, i]
            assert best == name and chance > 0.5, loss
        assert loss in ("ova", "ns") or abs(sum(usual[run][n, 0][1] for n in NAMES) - 1) < 1e-6
    ova = usual[losses.LOSSES.index("ova")]
    assert min(ova[name, 4][1] for name in NAMES[:2]) > 0.5  # with a question per label, a text can have two
    monkeypatch.setattr(embeddings, "GROUP_LABELS", 2)
    split = chances(spark, trained(lines, *ALL_LOSSES), *texts)
    for run, found in split.items():
        assert all(abs(chance - usual[run][key][1]) < 0.1 for key, (_, chance) in found.items()), losses.LOSSES[run]
    assert abs(sum(split[0][n, 0][1] for n in NAMES) - 1) < 1e-6


def test_blocks_in_waves_learn_the_same_and_leave_one_copy_of_the_vectors(spark, lines, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_LINES", 30)
    at_once = chances(spark, trained(lines, {}), *[[name] for name in NAMES])[0]
    monkeypatch.setattr(embeddings, "WAVE_CELLS", 1)
    made = []
    monkeypatch.setattr(embeddings, "Stored", lambda *about: made.append(Stored(*about)) or made[-1])
    in_waves = trained(lines, {})
    left = [Path(table.path.removeprefix("file://")) for table in made]
    # Lines, blocks, and vectors: more than one table for each of four rounds.
    assert len(made) > 2 + 4 and [p.name.split("-")[0] for p in left if p.exists()] == ["vectors"]
    of_several = trained(lines, {}, {"epoch": 3}, {})
    for found in (chances(spark, in_waves, *[[name] for name in NAMES])[0], chances(spark, of_several, *[[name] for name in NAMES])[2]):
        assert found.keys() == at_once.keys()
        assert all(best == at_once[key][0] and abs(chance - at_once[key][1]) < 0.01 for key, (best, chance) in found.items())


def test_runs_larger_than_a_wave_take_turns(spark, lines, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_LINES", 30)
    monkeypatch.setattr(embeddings, "WAVE_CELLS", 1)
    add, together = Stored.add, []

    def noted(table, *rows):
        add(table, *rows)
        if "/vectors-" in table.path:
            together.append(table.read().select("run").distinct().count())
        return table

    monkeypatch.setattr(Stored, "add", noted)
    found = chances(spark, trained(lines, {"epoch": 2}, {"epoch": 2}), ["bravo"])
    assert set(together) == {1}
    assert all(abs(chance - found[1][key][1]) < 0.01 for key, (_, chance) in found[0].items())


def test_moved_runs_are_on_disk_once_and_read_by_themselves(spark, lines, scratch, monkeypatch):
    made = []
    monkeypatch.setattr(embeddings, "Stored", lambda *about: made.append(Stored(*about)) or made[-1])
    for runs in ([{"epoch": 2}], [{"epoch": 2}, {"epoch": 1}]):
        models = trained(lines, *runs)
        paths = [f"{scratch}/{len(runs)}/{run}" for run in range(len(runs))]
        before = chances(spark, models, ["bravo"])
        made_for_vectors = [Path(table.path.removeprefix("file://")) for table in made if "vectors-" in table.path]
        models.move(paths)
        assert made_for_vectors and not [f for path in made_for_vectors for f in path.rglob("*.parquet")]
        assert chances(spark, models, ["bravo"]) == before
    # A wave with blocks of one run reads no vectors of the other.
    monkeypatch.setattr(embeddings, "BLOCK_LINES", 30)
    monkeypatch.setattr(embeddings, "WAVE_CELLS", 1)
    texts = trained_texts(spark, 2, 40 * spark.sparkContext.defaultParallelism)
    grid = embeddings._Grid(texts, models)
    placed = grid.placed(texts, ["key"]).read()
    alone = [wave for wave, runs in grid.waves.items() if len(runs) == 1]
    assert alone
    for wave in alone:
        read = grid.known(grid.cells(placed, wave), models.vectors, wave).inputFiles()
        assert {run for run, path in enumerate(paths) if any(f"{path}/" in file for file in read)} == set(grid.waves[wave])


def trained_texts(spark, runs: int, size: int):
    """``size`` made-up texts for each run, as hashed features."""
    return spark.range(runs * size).selectExpr(f"cast(id % {runs} as int) AS run", "id AS key", "array(id % 7) AS ids")


def test_runs_trained_together_equal_runs_trained_alone(spark, lines):
    together = trained(lines, {"loss": "ns", "neg": 1}, {"loss": "ns", "neg": 9})
    found = chances(spark, together, ["bravo"])
    assert found[0] != found[1]
    assert chances(spark, trained(lines, {"loss": "ns", "neg": 9}), ["bravo"])[0] == found[1]


def test_classifier_is_a_pipeline_stage(spark, lines, scratch):
    models = trained(lines, {})
    narratives = spark.createDataFrame([(1, "ALPHA store"), (2, None), (2, "bravo"), (2, "bravo")], "id long, narrative string")
    stage = MerchantClassifier(models=models, inputCol="narrative", predictionCol="brand")
    fitted = Pipeline(stages=[stage]).fit(narratives)
    before = sorted(map(str, fitted.transform(narratives).collect()))
    fitted.write().save(f"{scratch}/pipeline")
    loaded = PipelineModel.load(f"{scratch}/pipeline")
    assert sorted(map(str, loaded.transform(narratives).collect())) == before and len(before) == 4
    assert sum("brand='Lbravo'" in row for row in before) >= 2 and fitted.transform(narratives).columns == ["id", "narrative", "brand"]
