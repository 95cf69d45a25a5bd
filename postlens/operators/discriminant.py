"""Fisher's linear discriminant (1936) on sparse term counts, for vocabularies of any size.

No terms x terms matrix is ever formed.  The fit only needs products of the
covariance with a few columns, and Spark sums these over the documents' sparse
rows.  Block conjugate gradients find the solution in some ten to twenty such passes;
the driver holds terms x columns numbers.  Many training sets that differ by
their held-out fold share every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import ship_package

#: Columns multiplied in a pass for each model: random ones join those of the classes, so that fewer passes are needed.
BLOCK_COLUMNS = 32
TOLERANCE = 1e-3
MAX_PASSES = 100
#: Numbers of all models' columns held at a time; further models take their turn later.
HELD_NUMBERS = 1 << 24
#: Documents that a task turns into a dense block over the terms they hold.
DENSE_ROWS = 64


class Discriminant(NamedTuple):
    """A fitted model; ``axes`` holds the weights of every term on each discriminant direction."""

    classes: np.ndarray
    log_priors: np.ndarray
    axes: np.ndarray
    offset: np.ndarray
    centroids: np.ndarray

    def classify(self, projected: np.ndarray, n_components: int) -> np.ndarray:
        """Most probable class of documents, given their counts times ``axes``."""
        gap = (projected - self.offset)[:, None, :n_components] - self.centroids[None, :, :n_components]
        return self.classes[np.argmax(self.log_priors - (gap ** 2).sum(axis=2) / 2, axis=1)]


def docs_as_rows(counts: DataFrame, units: DataFrame, key: str = "headline_id") -> DataFrame:
    """``units`` with each document's term ids in ``idx`` and their counts in ``val``, both empty without terms."""
    grouped = counts.groupBy(key).agg(F.collect_list("term_id").alias("idx"),
                                      F.collect_list(F.col("count").cast("double")).alias("val"))
    return (units.join(grouped, key, "left")
            .withColumn("idx", F.coalesce("idx", F.array().cast("array<int>")))
            .withColumn("val", F.coalesce("val", F.array().cast("array<double>"))))


def dense_blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch with the terms that they hold and their dense counts, some rows at a time."""
    ends = np.cumsum(np.asarray(batch["idx"].value_lengths()))
    starts = np.concatenate([[0], ends])
    terms, counts = np.asarray(batch["idx"].flatten()), np.asarray(batch["val"].flatten())
    for first in range(0, batch.num_rows, DENSE_ROWS):
        rows = slice(first, min(first + DENSE_ROWS, batch.num_rows))
        held = slice(starts[rows.start], starts[rows.stop])
        used, column = np.unique(terms[held], return_inverse=True)
        dense = np.zeros((rows.stop - rows.start, len(used)))
        dense[np.repeat(np.arange(len(dense)), np.diff(starts[rows.start:rows.stop + 1])), column] = counts[held]
        yield rows, used, dense


Kernel = Callable[[pa.RecordBatch, slice, np.ndarray, np.ndarray], np.ndarray]


def sum_products(docs: DataFrame, n_terms: int, n_columns: int, kernel: Kernel) -> np.ndarray:
    """Sum over all documents of ``kernel``'s terms x columns numbers.

    ``kernel`` takes a batch, some rows of it, their terms and dense counts,
    and returns a row of numbers for each of these terms.  Tasks add up their
    own documents; the sums of all tasks are added by ranges of terms.
    """
    span = max(1, (1 << 17) // n_columns)

    def add_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, n_columns))
        for batch in batches:
            for rows, used, dense in dense_blocks(batch):
                total[used] += kernel(batch, rows, used, dense)
        for number, first in enumerate(range(0, n_terms, span)):
            part = total[first:first + span]
            if part.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int32()), "sums": [part.tobytes()]})

    def add_tasks(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(sums.as_buffer()) for sums in parts["sums"])
        return pa.table({"part": parts["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    result = np.zeros((n_terms, n_columns))
    for number, sums in docs.mapInArrow(add_documents, schema).groupBy("part").applyInArrow(add_tasks, schema).collect():
        part = np.frombuffer(sums).reshape(-1, n_columns)
        result[number * span:number * span + len(part)] = part
    return result


def solve_block(target: np.ndarray) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solve ``A x = target`` for a covariance ``A`` that only the caller can multiply with.

    Yields columns and is sent ``A`` times these; returns ``x``, the shortest
    solution if ``A`` is singular.  All columns share their directions, which
    are kept orthogonal, so near-singular covariances do no harm.
    """
    n_wanted = target.shape[1]
    extra = np.random.default_rng(0).standard_normal((len(target), max(0, min(BLOCK_COLUMNS, len(target)) - n_wanted)))
    rest, size = np.linalg.qr(np.hstack([target, extra]))
    goal = TOLERANCE * np.linalg.norm(size, axis=0)
    directions, solution = rest, np.zeros_like(rest)
    for _ in range(MAX_PASSES):
        product = yield directions
        step = np.linalg.pinv(directions.T @ product, hermitian=True, rcond=1e-13)
        solution += directions @ (step @ size)
        rest, turn = np.linalg.qr(rest - product @ step)
        directions = rest + directions @ turn.T
        size = turn @ size
        if (np.linalg.norm(size, axis=0) <= goal)[:n_wanted].all():
            break
    return solution[:, :n_wanted]


def fit_discriminants(docs: DataFrame, n_terms: int, held_out: list[tuple[int, int] | None]) -> list[Discriminant]:
    """A model for each entry of ``held_out``, with as many directions as the classes allow.

    ``docs`` has ``label``, ``folds`` (the document's fold in each repeat),
    ``idx`` and ``val``.  An entry ``(repeat, fold)`` leaves that fold out of
    the training, None leaves out nothing.
    """
    ship_package(docs.sparkSession)
    sizes = docs.groupBy("label", "folds").count().collect()
    columns = max(BLOCK_COLUMNS, len({row.label for row in sizes}) + 1)
    together = max(1, HELD_NUMBERS // (columns * max(1, n_terms)))
    return [model for first in range(0, len(held_out), together)
            for model in _fit_together(docs, n_terms, held_out[first:first + together], sizes)]


def _fit_together(docs: DataFrame, n_terms: int, held_out: list, sizes: list) -> list[Discriminant]:
    labels = np.unique([row.label for row in sizes])
    n_labels, n_models = len(labels), len(held_out)

    def trains(folds: list) -> np.ndarray:
        """Which documents (rows) train which models (columns)."""
        return np.array([[left is None or of[left[0]] != left[1] for left in held_out] for of in folds],
                        float).reshape(len(folds), n_models)

    count = np.zeros((n_labels, n_models))
    np.add.at(count, np.searchsorted(labels, [row.label for row in sizes]),
              trains([row.folds for row in sizes]) * np.array([row["count"] for row in sizes])[:, None])

    def class_sums(batch: pa.RecordBatch, rows: slice, used: np.ndarray, dense: np.ndarray) -> np.ndarray:
        mask = trains(batch["folds"][rows].to_pylist())
        is_label = np.asarray(batch["label"][rows])[:, None] == labels
        by_class = (mask[:, :, None] * is_label[:, None, :]).reshape(len(mask), -1)
        return dense.T @ by_class

    sums = sum_products(docs, n_terms, n_models * n_labels, class_sums).reshape(n_terms, n_models, n_labels)
    fits = [_fit_one(labels, count[:, m], sums[:, m].T) for m in range(n_models)]
    models: list = [None] * n_models
    asked: dict[int, np.ndarray] = {}

    def go_on(m: int, product: np.ndarray | None) -> None:
        try:
            asked[m] = fits[m].send(product)
        except StopIteration as end:
            models[m] = end.value
            asked.pop(m, None)

    for m in range(n_models):
        go_on(m, None)
    while asked:
        asking = list(asked)
        widths = [asked[m].shape[1] for m in asking]
        shared = docs.sparkSession.sparkContext.broadcast((asking, widths, np.hstack([asked[m] for m in asking])))

        def products(batch: pa.RecordBatch, rows: slice, used: np.ndarray, dense: np.ndarray) -> np.ndarray:
            asking, widths, columns = shared.value
            mask = np.repeat(trains(batch["folds"][rows].to_pylist())[:, asking], widths, axis=1)
            return dense.T @ (mask * (dense @ columns[used]))

        total = sum_products(docs, n_terms, sum(widths), products)
        shared.destroy()
        for m, end, width in zip(asking, np.cumsum(widths), widths):
            go_on(m, total[:, end - width:end])
    return models


def _fit_one(labels: np.ndarray, count: np.ndarray, sums: np.ndarray) -> Generator[np.ndarray, np.ndarray, Discriminant]:
    """Fit from class counts and sums; yields columns and is sent their products with the raw second moments.

    The total covariance is solved for, since the class means always lie in
    its range; how it splits into variance within and between classes only
    takes a classes x classes matrix.
    """
    seen = count > 0
    labels, count, sums = labels[seen], count[seen], sums[seen]
    total = count.sum()
    priors = count / total
    means = sums / count[:, None]
    center = priors @ means
    means = means - center
    left, spread, right = np.linalg.svd(means.T, full_matrices=False)
    rank = int((spread > 1e-10 * max(spread.max(initial=0), 1e-10)).sum())
    if not rank:
        return Discriminant(labels, np.log(priors), np.zeros((len(center), 0)), np.zeros(0), np.zeros((len(labels), 0)))
    solver = solve_block(left[:, :rank])
    columns = next(solver)
    while True:
        moments = yield columns
        try:
            columns = solver.send(moments / total - np.outer(center, center @ columns))
        except StopIteration as end:
            solved = end.value @ (spread[:rank, None] * right[:rank])
            break
    weight = np.sqrt(priors)
    between = weight[:, None] * (means @ solved) * weight
    share, turn = np.linalg.eigh((between + between.T) / 2)
    order = np.argsort(share)[::-1][:min(rank, len(labels) - 1)]
    # Share of a direction's variance that lies between the classes; the rest is brought to one.
    # Directions that part the training documents entirely weigh alike, as their rest is below the solver's precision.
    share = np.clip(share[order], 1e-12, 1 - TOLERANCE)
    within = share * (1 - share) * total / max(total - len(labels), 1)
    axes = solved @ (weight[:, None] * turn[:, order]) / np.sqrt(within)
    return Discriminant(labels, np.log(priors), axes, center @ axes, means @ axes)


def predict_classes(docs: DataFrame, model: Discriminant, n_components: int, key: str = "headline_id") -> DataFrame:
    """``key, predicted`` for every row of ``docs`` (``key, idx, val``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.classify(dense @ shared.value.axes[used], n_components)
                     for _, used, dense in dense_blocks(batch)]
            yield pa.RecordBatch.from_pydict({key: batch[key], "predicted": pa.array(np.concatenate([[], *found]), pa.int32())})

    return docs.select(key, "idx", "val").mapInArrow(predict, f"{key} long, predicted int")


def heldout_accuracy(docs: DataFrame, n_terms: int, held_out: list[tuple[int, int]], components: list[int]) -> DataFrame:
    """``model, n_components, accuracy`` on the fold that each model leaves out; ``model`` counts along ``held_out``."""
    models = fit_discriminants(docs, n_terms, held_out)
    shared = docs.sparkSession.sparkContext.broadcast((models, np.hstack([model.axes for model in models])))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, axes = shared.value
        ends = np.cumsum([model.axes.shape[1] for model in models])
        for batch in batches:
            found = []
            for rows, used, dense in dense_blocks(batch):
                projected = dense @ axes[used]
                label = np.asarray(batch["label"][rows])
                folds = np.array(batch["folds"][rows].to_pylist())
                for number, (model, (repeat, fold), end) in enumerate(zip(models, held_out, ends)):
                    tested = folds[:, repeat] == fold
                    own = projected[tested, end - model.axes.shape[1]:end]
                    found += [(number, n, int(tested.sum()), int((model.classify(own, n) == label[tested]).sum()))
                              for n in components if tested.any()]
            names = ("model", "n_components", "n", "n_right")
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(found, np.int64).reshape(-1, 4).T], names=names)

    return (docs.mapInArrow(judge, "model long, n_components long, n long, n_right long")
            .groupBy("model", "n_components").agg((F.sum("n_right") / F.sum("n")).alias("accuracy")))
