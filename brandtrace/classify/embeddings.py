"""Text classifiers that learn a vector for every n-gram bucket and every label.

A text is the sum of its features' vectors over the square root of their number; its
products with the labels' vectors give probabilities, by one of the losses in
``losses``. Both kinds of vectors are learned by gradient descent.

Any number of classifiers ("runs") with settings of their own are trained together,
one Spark job for every two epochs. In each job the lines are trained in blocks. A block fetches
the vectors of its features and those of one group of labels; afterwards every vector is
averaged over the blocks that changed it, and the steps of all groups are added up. So
memory depends on the size of a block and of a group, not on the number of lines,
buckets or labels. Blocks take turns in waves that keep all cores busy. Only one wave's copies
of the vectors are on disk at a time, next to the averages so far. Runs too large for one wave
are trained one after the other. Softmax needs the weight of the labels in all other groups too, which
a pass before each job adds up.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.classify import features as FT
from brandtrace.classify import losses
from brandtrace.classify.naive_bayes import list_column
from brandtrace.functions import text as X
from brandtrace.operators.joins import lookup_join, materialise
from brandtrace.session import Stored

BLOCK_LINES = 10_000
GROUP_LABELS = 10_000
BATCH_LINES = 16
WAVE_CELLS = 4  # cells for each core in a wave
ROUND_EPOCHS = 2  # epochs that a block trains between two averages, unless labels are in several groups
SCORED_LINES = 256
RARELY_MET = 0.01  # weight of a block without lines of a label, which still learns what it isn't
ANY_TEXT = -1  # a feature that every text has, so that frequent labels are likelier
STATE = "run int, is_unit boolean, id long, vector binary"  # vectors are packed 16-bit numbers
CHANGED = f"_cell long, weight double, {STATE}"


@dataclass
class TextModels:
    """Classifiers trained together. ``settings`` has one entry per run, numbered from 0."""
    settings: list[dict]
    classes: DataFrame  # run, label, class_id, n_lines
    vectors: DataFrame  # run, is_unit, id, vector: of features, and of labels or forks
    shared: dict = field(default_factory=dict)
    working: list[Stored] = field(default_factory=list)  # where training left the vectors; by run if there are several

    def of_run(self, run: int) -> TextModels:
        only = [df.where(F.col("run") == run).withColumn("run", F.lit(0)) for df in (self.classes, self.vectors)]
        return TextModels([self.settings[run]], *only)

    def save(self, path: str, run: int = 0) -> str:
        """Write one run's classifier to the new folder ``path``."""
        model = self.of_run(run)
        model.vectors.drop("run").write.parquet(f"{path}/vectors")
        model.classes.drop("run").write.parquet(f"{path}/classes")
        self.vectors.sparkSession.createDataFrame([(json.dumps(model.settings[0]),)], "settings string").coalesce(
            1).write.text(f"{path}/settings")
        return path

    def move(self, paths: list[str]) -> None:
        """Save every run's classifier to its new folder in ``paths`` and use it from there, so that no run is on disk twice."""
        moved = []
        for run, path in enumerate(paths):
            vectors = load(self.vectors.sparkSession, self.save(path, run)).vectors
            moved.append(vectors.select(F.lit(run).alias("run"), "is_unit", "id", "vector"))
            for stored in self.working:
                stored.remove(f"run={run}" if len(paths) > 1 else "")
        self.vectors, self.working = reduce(DataFrame.union, moved), []

    def known_labels(self):
        """What drawing labels or walking the label tree needs, for the runs that do; sent to all tasks once."""
        if not self.shared:
            runs = [r for r, s in enumerate(self.settings) if s["loss"] in losses.SHARED]
            table = self.classes.where(F.col("run").isin(runs)).select("run", "class_id", "n_lines").toPandas() if runs else None
            found = {r: losses.SHARED[self.settings[r]["loss"]](*(part[c].to_numpy() for c in ("class_id", "n_lines")))
                     for r, part in (table.groupby("run") if runs else ())}
            self.shared = {"labels": self.classes.sparkSession.sparkContext.broadcast(found)}
        return self.shared["labels"]


def load(spark: SparkSession, path: str) -> TextModels:
    """Read a classifier written by :meth:`TextModels.save`."""
    settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
    numbered = [spark.read.parquet(f"{path}/{name}").withColumn("run", F.lit(0)) for name in ("classes", "vectors")]
    return TextModels([settings], *numbered)


def _packed(vectors: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(vectors, np.float16)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * 2)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(column: pa.ChunkedArray | pa.Array, dim: int | None = None) -> np.ndarray:
    """Vectors of one length, a row each; missing ones are left out. With ``dim``, those of 32-bit numbers are read too."""
    rows = column.drop_null().to_pylist()
    if not rows:
        return np.zeros((0, 0), np.float32)
    kind = np.float32 if len(rows[0]) == 4 * (dim or 0) else np.float16
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float32)


def _first_vectors(ids: np.ndarray, dim: int, seed: int) -> np.ndarray:
    """Random vectors of about length one, a fixed function of id and seed."""
    x = (ids.astype(np.uint64)[:, None] * np.uint64(dim) + np.arange(dim, dtype=np.uint64)) ^ np.uint64(seed << 40)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return (((x >> np.uint64(11)) / 2.0 ** 52 - 1) * np.sqrt(3 / dim)).astype(np.float32)


def _sorted_vectors(known: pa.Table, dim: int, first) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order with their vectors; ``first(ids)`` stands in for those that have none yet."""
    ids, new = known.column("id").to_numpy(), pc.is_null(known.column("vector")).to_numpy(zero_copy_only=False)
    vectors = np.empty((len(ids), dim), np.float32)
    vectors[new] = first(ids[new])
    if not new.all():
        vectors[~new] = _unpacked(known.column("vector"), dim)
    order = np.argsort(ids)
    return ids[order], vectors[order]


class _Block:
    """Texts of a block as positions in the table of their features' vectors, and the vectors of a group of units."""

    def __init__(self, texts: pa.Table, known: pa.Table, dim: int, seed: int = 0):
        is_unit = known.column("is_unit")
        self.units, self.unit_vectors = _sorted_vectors(known.filter(is_unit), dim, lambda ids: np.zeros((len(ids), dim), np.float32))
        self.ids, self.vectors = _sorted_vectors(known.filter(pc.invert(is_unit)), dim,
                                                 lambda ids: _first_vectors(ids, dim, seed))
        wanted, starts = list_column(texts.column("ids"))
        at = losses.places(self.ids, wanted.to_numpy())
        self.at, self.starts = at[at >= 0], np.append(0, np.cumsum(at >= 0))[starts]

    def hidden(self, rows: np.ndarray):
        """The rows' text vectors, with the features they are made of, their owners and their scale."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        used = self.at[np.arange(len(owner)) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)]
        scale = (1 / np.sqrt(np.maximum(sizes, 1)))[:, None].astype(np.float32)
        text = np.zeros((len(rows), self.vectors.shape[1]), np.float32)
        if len(used):
            filled = np.flatnonzero(sizes)
            text[filled] = np.add.reduceat(self.vectors[used], (np.cumsum(sizes) - sizes)[filled])
        return text * scale, used, owner, scale


def _log_weight(scores: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of exponentials of each row."""
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


class _Grid:
    """Cells of work: every run's blocks of texts, each with every group of the run's labels."""

    def __init__(self, texts: DataFrame, models: TextModels, whole_trees: bool = False):
        count = lambda df: {r["run"]: r["count"] for r in df.groupBy("run").count().collect()}  # one row per run
        lines, labels, first = count(texts), count(models.classes), 0
        self.per_wave = WAVE_CELLS * texts.sparkSession.sparkContext.defaultParallelism
        rows, self.waves = [], {}
        for run, settings in enumerate(models.settings):
            hs = settings["loss"] == "hs"
            blocks = max(-(-lines.get(run, 0) // BLOCK_LINES), 1)
            groups = 1 if hs and whole_trees else max(-(-labels.get(run, 0) // GROUP_LABELS), 1)
            rows.append((run, first, blocks, groups, labels.get(run, 0), hs))
            last = first + (blocks - 1) * groups
            for wave in range(first // self.per_wave, last // self.per_wave + 1):
                self.waves.setdefault(wave, []).append(run)
            first += blocks * groups
        self.groups = [r[3] for r in rows]
        self.turns = {}  # runs that begin in the same wave are trained together
        for run, begin, *_ in rows:
            self.turns.setdefault(begin // self.per_wave, []).append(run)
        self.tasks = 4 * min(first, self.per_wave + max(self.groups))  # so that few cells share one
        self.runs = F.broadcast(texts.sparkSession.createDataFrame(
            rows, "run int, first long, blocks long, groups long, labels long, hs boolean"))

    def wave(self, block: Column) -> Column:
        """The wave of a block: that of its first cell."""
        return F.floor((F.col("first") + block * F.col("groups")) / self.per_wave).cast("int")

    def placed(self, texts: DataFrame, keys: list[str]) -> Stored:
        """``texts`` with their blocks, stored by wave."""
        block = F.pmod(F.xxhash64(*keys), "blocks").alias("_block")
        rows = texts.join(self.runs, "run").select(*texts.columns, "first", "groups", block).withColumn(
            "_wave", self.wave(F.col("_block")))
        return Stored(texts.sparkSession, "blocks", rows.schema).add(rows.repartition("run", "_block"), ("_wave",))

    def cells(self, placed: DataFrame, wave: int) -> DataFrame:
        """The texts of a wave with ``_cell``, once for every group of labels."""
        group = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("_group")
        rows = placed.where(F.col("_wave") == wave).select("*", group)
        cell = (F.col("first") + F.col("_block") * F.col("groups") + F.col("_group")).alias("_cell")
        return rows.select("*", cell).drop("first", "groups", "_block", "_wave", "_group").repartition(self.tasks, "_cell")

    def first_units(self, models: TextModels) -> DataFrame:
        """The units of all runs before they have learned anything."""
        labels = models.classes.join(self.runs.where("not hs"), "run").select("run", F.col("class_id").alias("id"))
        forks = self.runs.where("hs and labels > 1").select("run", F.explode(F.expr("sequence(labels, 2 * labels - 2)")).alias("id"))
        return labels.union(forks).select("run", F.lit(True).alias("is_unit"), "id",
                                          F.lit(None).cast("binary").alias("vector"))

    def known(self, cells: DataFrame, vectors: DataFrame, wave: int) -> DataFrame:
        """For every cell of a wave the vectors of its texts' features and of its group of labels."""
        vectors = vectors.where(F.col("run").isin(self.waves[wave]))  # those of all other runs needn't be read
        needed = cells.select(F.col("_cell").alias("_needed_in"), "run", F.explode("ids").alias("id")).distinct()
        features = vectors.where("not is_unit").select("run", "id", "vector")
        blocks = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: self.wave(b) == wave)
        units = vectors.where("is_unit").join(self.runs, "run").select("*", F.explode(blocks).alias("_block")).select(
            (F.col("first") + F.col("_block") * F.col("groups") + F.pmod("id", "groups")).alias("_needed_in"),
            "is_unit", "id", "vector")
        return needed.join(features, ["run", "id"], "left").select(
            "_needed_in", F.lit(False).alias("is_unit"), "id", "vector").union(units).repartition(self.tasks, "_needed_in")


def _hashed(docs: DataFrame, settings: list[dict], columns: list) -> DataFrame:
    """``columns`` of ``docs`` with ``ids``, the buckets of the features under each run's settings."""
    runs = docs.sparkSession.createDataFrame([(r, int(s["bucket"])) for r, s in enumerate(settings)], "run int, _bucket long")
    ids = F.transform("features", lambda f: F.pmod(F.xxhash64(f), F.col("_bucket")))
    return docs.join(F.broadcast(runs), "run").select(
        "run", *columns, F.concat(ids, F.array(F.lit(ANY_TEXT).cast("long"))).alias("ids"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the run each row belongs to, the first if it doesn't say."""
    return docs if "run" in docs.columns else docs.withColumn("run", F.lit(0))


def _state(cell: int, run: int, weights: np.ndarray, ids: np.ndarray, vectors: np.ndarray, units: np.ndarray,
           unit_vectors: np.ndarray) -> pa.Table:
    size = len(ids) + len(units)
    return pa.table({"_cell": np.full(size, cell), "weight": weights, "run": np.full(size, run, np.int32), "is_unit": np.arange(size) >= len(ids),
                     "id": np.append(ids, units), "vector": _packed(np.vstack([vectors, unit_vectors]))})


def _averaged(changed: DataFrame) -> DataFrame:
    """The mean of each vector over all cells, weighted by how often they met it, and added up in their order.

    Means have the sum of the weights and can be averaged with those of other cells.
    """
    def run(batches):
        last, total, count = None, None, 0.0
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("run", "is_unit", "id")])
            starts = np.flatnonzero((np.diff(key, prepend=key[:, :1] - 1) != 0).any(axis=0))
            keys, sizes = key[:, starts], np.diff(starts, append=key.shape[1])
            for number in np.unique(keys[0]):  # vectors of one run have one length
                here = np.flatnonzero(keys[0] == number)
                first, end = starts[here[0]], starts[here[-1]] + sizes[here[-1]]
                weight = batch.column("weight").slice(first, end - first).to_numpy()
                vectors = _unpacked(batch.column("vector").slice(first, end - first)) * weight[:, None]
                sums, counts = (np.add.reduceat(x, starts[here] - first) for x in (vectors, weight))
                names = keys[:, here]
                if last is not None and (last == names[:, 0]).all():  # goes on from the batch before
                    sums[0], counts[0] = sums[0] + total, counts[0] + count
                elif last is not None:
                    yield mean(last[:, None], total[None], np.array([count]))
                yield mean(names[:, :-1], sums[:-1], counts[:-1])
                last, total, count = names[:, -1], sums[-1], counts[-1]
        if last is not None:
            yield mean(last[:, None], total[None], np.array([count]))

    def mean(key, sums, counts):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), -1)), pa.array(counts), pa.array(key[0], pa.int32()),
                                           pa.array(key[1] == 1), pa.array(key[2]), _packed(sums / counts[:, None])],
                                          ["_cell", "weight", "run", "is_unit", "id", "vector"])

    name = ["run", "is_unit", "id"]
    return changed.repartition(*name).sortWithinPartitions(*name, "_cell").mapInArrow(run, CHANGED)


def _with_rest(cells: DataFrame, known: DataFrame, settings: list[dict], seed: int) -> DataFrame:
    """``cells`` with ``rest``, the logarithm of the weight that a text gives to the labels of all other groups."""
    def weigh(part: pa.Table, known: pa.Table) -> pa.Table:
        part = part.select(["_cell", "line", "class_id", "run", "ids"])
        weight = np.full(part.num_rows, -np.inf)
        if part.num_rows and settings[run := part.column("run")[0].as_py()]["loss"] == "softmax":
            block = _Block(part, known, int(settings[run]["dim"]), seed)
            for first in range(0, len(weight) if len(block.units) else 0, SCORED_LINES):
                rows = np.arange(first, min(first + SCORED_LINES, len(weight)))
                weight[rows] = _log_weight(block.hidden(rows)[0] @ block.unit_vectors.T)
        return part.select(["_cell", "line", "class_id"]).append_column("weight", pa.array(weight))

    found = cells.groupBy("_cell").cogroup(known.groupBy("_needed_in")).applyInArrow(
        weigh, "_cell long, line long, class_id long, weight double")
    parts = found.groupBy("line", "class_id").agg(F.collect_list(F.struct("_cell", "weight")).alias("_parts"))  # one per group
    others = F.transform(F.filter("_parts", lambda p: p["_cell"] != F.col("_cell")), lambda p: p["weight"])
    rest = cells.join(parts, ["line", "class_id"]).withColumn("_others", others).withColumn("_top", F.array_max("_others"))
    total = F.aggregate("_others", F.lit(0.0), lambda a, w: a + F.exp(w - F.col("_top")))
    return rest.select(*cells.columns, F.when(F.col("_top") == float("-inf"), F.col("_top")).otherwise(
        F.col("_top") + F.ln(total)).alias("rest"))


def train(lines: DataFrame, key: Column, settings: dict | list[dict], seed: int = 42) -> TextModels:
    """Fit on rows with ``labels``, ``features`` and a number, ``key``, which orders them.

    With a list of settings, column ``run`` says which of them a row is for. ``lr``,
    ``dim``, ``epoch``, ``loss``, ``neg``, ``bucket`` and ``min_count_label`` apply here.
    """
    settings = [settings] if isinstance(settings, dict) else settings
    spark = lines.sparkSession
    labels = F.array_distinct("labels")
    rows = _hashed(_numbered(lines), settings, [
        key.alias("key"), F.monotonically_increasing_id().alias("line"), F.explode(labels).alias("label"),
        F.transform(labels, lambda x: F.xxhash64(x)).alias("all_labels")])
    hashed = Stored(spark, "lines", rows.schema).add(rows)
    rows = hashed.read()
    enough = F.broadcast(spark.createDataFrame([(r, int(s["min_count_label"])) for r, s in enumerate(settings)],
                                               "run int, least int"))
    classes = materialise(rows.groupBy("run", "label").agg(F.count("*").alias("n_lines")).join(enough, "run")
                          .where("n_lines >= least").select("run", "label", F.xxhash64("label").alias("class_id"), "n_lines"))
    texts = lookup_join(rows, classes.select("run", "label", "class_id"), ["run", "label"], materialised=True).select(
        "run", "key", "line", "class_id", "all_labels", "ids")
    models = TextModels(settings, classes, spark.createDataFrame([], STATE))
    grid, shared = _Grid(texts, models), models.known_labels()
    placed = grid.placed(texts, ["key"])
    hashed.remove()
    groups = grid.groups
    # Groups of labels have to see each other's steps more often than blocks of lines.
    together = 1 if max(groups) > 1 else ROUND_EPOCHS
    of_runs = Stored(spark, "run-vectors", STATE) if len(settings) > 1 else None  # so that each run can be read by itself
    for turn in grid.turns.values():
        state, last, last_done, finished = grid.first_units(models), [], [], []
        for start in range(0, max(int(settings[r]["epoch"]) for r in turn), together):
            active = [r for r in turn if start < int(settings[r]["epoch"])]
            still = F.col("run").isin(active)
            state = state.where(still)

            def learn(part: pa.Table, known: pa.Table) -> pa.Table:
                if not part.num_rows:
                    return _state(0, 0, np.zeros(0), *[np.zeros(0, np.int64), np.zeros((0, 1))] * 2)
                run = part.column("run")[0].as_py()
                own = settings[run]
                part = part.sort_by([("key", "ascending"), ("class_id", "ascending")])
                block, target = _Block(part, known, int(own["dim"]), seed), part.column("class_id").to_numpy()
                several = np.flatnonzero(pc.greater(pc.list_value_length(part.column("all_labels")), 1).to_numpy())
                also = {i: np.setdiff1d(part.column("all_labels")[int(i)].as_py(), target[i]) for i in several}
                before, epochs = block.vectors.copy(), int(own["epoch"])
                for epoch in range(start, min(start + together, epochs)):
                    learner = losses.LEARNERS[own["loss"]](
                        block.units, block.unit_vectors, target, also, shared=shared.value.get(run), neg=int(own["neg"]),
                        random=np.random.default_rng([seed, epoch, 1]),
                        rest=part.column("rest").to_numpy() if "rest" in part.column_names else None)
                    order = np.random.default_rng([seed, epoch]).permutation(len(target))
                    for first in range(0, len(order), BATCH_LINES):
                        batch = order[first:first + BATCH_LINES]
                        step = float(own["lr"]) * (1 - (epoch + first / len(order)) / epochs)
                        text, used, owner, scale = block.hidden(batch)
                        slope = learner.learn(batch, text, step) * scale if len(block.units) else np.zeros_like(text)
                        losses.add_rows(block.vectors, used, -step * slope[owner])
                if groups[run] > 1:  # the mean over groups is to give the sum of their steps
                    block.vectors = before + groups[run] * (block.vectors - before)
                weights = np.append(np.bincount(block.at, minlength=len(block.ids)), RARELY_MET + losses.met(
                    own["loss"], block.units, target, shared.value.get(run)))
                return _state(part.column("_cell")[0].as_py(), run, weights, block.ids, block.vectors, block.units, block.unit_vectors)

            parts = []  # stored averages, with the runs that they are complete for
            for wave, members in grid.waves.items():
                if set(members).isdisjoint(active):
                    continue
                now = grid.cells(placed.read(), wave).where(still)
                known = grid.known(now, state, wave)
                if max(groups) > 1:
                    now = _with_rest(now, known, settings, seed)
                changed = now.groupBy("_cell").cogroup(known.groupBy("_needed_in")).applyInArrow(learn, CHANGED)
                here, averaged = set(members) & set(active), Stored(spark, "vectors", CHANGED)
                begun = parts[-1][1] & here if parts else set()  # at most one run, as cells are in order of runs
                if begun:
                    changed = changed.union(parts[-1][0].read().where(F.col("run").isin(*begun)))
                averaged.add(_averaged(changed))
                if begun:
                    parts[-1][1].difference_update(begun)
                    if not parts[-1][1]:
                        parts.pop()[0].remove()
                parts.append((averaged, here))
            for part in () if last_done else last:
                part.remove()
            state = reduce(DataFrame.union, [part.read().where(F.col("run").isin(*whole)) for part, whole in parts]).select(
                "run", "is_unit", "id", "vector")
            done = [r for r in active if int(settings[r]["epoch"]) <= start + together]
            if done:
                finished.append(([part for part, _ in parts], state.where(F.col("run").isin(done))))
            last, last_done = [part for part, _ in parts], done
        if of_runs:
            for _, part in finished:
                of_runs.add(part, ("run",))
            for stored in [stored for parts, _ in finished for stored in parts]:
                stored.remove()
        else:
            models.working, models.vectors = finished[0]
    placed.remove()
    if of_runs:
        models.working, models.vectors = [of_runs], of_runs.read()
    return models


def predict(models: TextModels, docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the likeliest ``prediction``, its ``confidence`` and ``loss`` for every row of ``docs``.

    ``docs`` has ``features``, and may have ``run`` and the true ``label``. Loss is the negative
    logarithm of that label's probability, and NULL where the model doesn't know it. ``keys``
    tell the rows of a run apart. A run without labels predicts nothing.
    """
    docs, settings, shared = _numbered(docs), models.settings, models.known_labels()
    label = F.col("label") if "label" in docs.columns else F.lit(None).cast("string")
    texts = _hashed(docs, settings, [*(k for k in keys if k != "run"), F.xxhash64(label).alias("own")])
    hashed = Stored(docs.sparkSession, "texts", texts.schema).add(texts)
    texts = hashed.read()
    keys = ["run", *(k for k in keys if k != "run")]
    grid = _Grid(texts, models, whole_trees=True)
    placed = grid.placed(texts, keys[1:])
    hashed.remove()

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        """The best label of the cell's group, its score, the weight of all its labels, and the own label's score."""
        run = part.column("run")[0].as_py() if part.num_rows else 0
        block, own = _Block(part, known, int(settings[run]["dim"])), part.column("own").to_numpy()
        best, top, weight, mine = (np.full(len(own), fill) for fill in (0, -np.inf, -np.inf, np.nan))
        units = block.unit_vectors.astype(np.float64)
        for first in range(0, len(own), SCORED_LINES):
            rows = np.arange(first, min(first + SCORED_LINES, len(own)))
            text = block.hidden(rows)[0].astype(np.float64)
            if settings[run]["loss"] == "hs":
                if run in shared.value:
                    tree = shared.value[run]
                    found = [tree.best(t, units) for t in text]
                    best[rows], top[rows] = [f[0] for f in found], np.log([max(f[1], 1e-300) for f in found])
                    mine[rows] = tree.log_chance(text, own[rows], units)
            elif len(block.units):
                scores = np.round(text @ units.T, 9)
                at = losses.places(block.units, own[rows])
                best[rows], top[rows] = block.units[scores.argmax(axis=1)], scores.max(axis=1)
                weight[rows] = _log_weight(scores)
                mine[rows] = np.where(at >= 0, scores[np.arange(len(rows)), at], np.nan)
        part = part.select(keys)
        for name, column in (("best", best), ("top", top), ("weight", weight), ("mine", mine)):
            part = part.append_column(name, pa.array(column, from_pandas=True))
        return part

    schema = texts.select(*keys, F.lit(0).cast("long").alias("best"), *(
        F.lit(None).cast("double").alias(c) for c in ("top", "weight", "mine"))).schema
    found = Stored(docs.sparkSession, "scores", schema)
    for wave in grid.waves:
        cells = grid.cells(placed.read(), wave)
        found.add(cells.groupBy("_cell").cogroup(grid.known(cells, models.vectors, wave).groupBy("_needed_in")).applyInArrow(score, schema))
    placed.remove()
    scored = found.read()
    if max(grid.groups) > 1:
        highest = F.max("weight")
        scored = scored.groupBy(*keys).agg(
            F.max_by("best", F.struct("top", "best")).alias("best"), F.max("top").alias("top"), F.max("mine").alias("mine"),
            highest.alias("_highest"), F.collect_list("weight").alias("_weights")).withColumn(
            "weight", F.col("_highest") + F.ln(F.aggregate("_weights", F.lit(0.0), lambda a, w: a + F.exp(w - F.col("_highest")))))
    loss = F.broadcast(docs.sparkSession.createDataFrame([(r, s["loss"]) for r, s in enumerate(settings)], "run int, _loss string"))
    names = models.classes.select("run", F.col("class_id").alias("best"), F.col("label").alias("prediction"))
    named = lookup_join(scored.join(loss, "run"), names, ["run", "best"], "left", materialised=True)

    def cost(score):
        """-ln of the probability that a score stands for."""
        score = F.col(score)
        return (F.when(F.col("_loss") == "softmax", F.col("weight") - score).when(F.col("_loss") == "hs", -score)
                .otherwise(F.when(score > 0, F.log1p(F.exp(-score))).otherwise(F.log1p(F.exp(score)) - score)))

    known = F.col("prediction").isNotNull()
    return named.select(*keys, "prediction", F.when(known, F.exp(-cost("top"))).alias("confidence"),
                        F.when(known, cost("mine")).alias("loss"))


def classify(models: TextModels, rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the likeliest label of their narrative ``text`` as ``prediction``, and its ``confidence``.

    Narratives are cleaned like those the first run learned from. Equal ones are scored once.
    """
    own = models.settings[0]
    cleaned = rows.withColumn("_clean", X.clean_description(text))
    docs = FT.add_features(cleaned.select("_clean").distinct(), X.words("_clean"), own["word_ngrams"], own["minn"], own["maxn"])
    found = predict(models, docs, ["_clean"]).select("_clean", "prediction", "confidence")
    return cleaned.join(found, "_clean").drop("_clean")

