"""Approximate nearest neighbours by stable projections and a kd-tree.

The nearest vectors are those with the largest inner product. Vectors of similar length are
lifted by one coordinate to equal length, which turns that into the smallest distance. A
Gaussian projection to ``PROJECTED`` dimensions is stable: a squared distance ``d2`` becomes
``d2`` times a chi-square variable. So the true neighbours of a query lie near it in the
projection, too, and their order there says when to stop.

1. Equal vectors are merged, with their ``k + 1`` smallest ids, so copies cost one row.
2. A kd-tree over the projected vectors cuts them into cells. Its splits are fitted to a
   sample of ``SAMPLE_PER_CELL`` vectors per cell; every vector is then put into its cell,
   and the cells' bounding boxes cover all of them.
3. A query takes the cells in the order of their projected distance. Vectors of a cell are
   verified by their exact inner product. A cell, and all behind it, is left out once a
   neighbour better than the query's k-th best so far would be projected so far away with a
   probability of at most ``1 - confidence``. The test is repeated after each of ``ROUNDS``.
4. Queries and cells meet by a shuffle; cells that very many queries ask for are copied to
   several tasks, each of which takes a share of the queries.

Defined results for odd rows: rows with a null id, and vectors that are null, zero or hold
null or non-finite components take no part; a shorter vector counts as filled up with
zeros; repeated rows count once; different vectors under one id are searched and found one
by one; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixtape.llm.text import broadcast_if_small
from fixtape.session import shared_dir

#: Even, so that the chi-square distribution has a closed form.
PROJECTED = 8
CELL = 1024
MAX_CELLS = 1 << 16
SAMPLE_PER_CELL = 16
#: Cells that a query has taken after each round; the last round takes all that are left.
ROUNDS = (1, 8, None)
#: Queries of one cell that one task answers, and how many of them at once.
SHARE = 1 << 16
BATCH = 512


def chi_square_quantile(share: float, freedom: int = PROJECTED) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with that probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def kd_splits(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each split of a complete kd-tree, in order of levels."""
    dims, values, groups = [], [], [points]
    for _ in range(depth):
        halves = []
        for own in groups:
            dim = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            value = float(np.median(own[:, dim])) if len(own) else 0.0
            dims.append(dim)
            values.append(value)
            halves += [own[own[:, dim] <= value], own[own[:, dim] > value]]
        groups = halves
    return np.array(dims, int), np.array(values)


def kd_leaf(points: np.ndarray, dims: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The leaf of every point."""
    node = np.zeros(len(points), int)
    for _ in range((len(dims) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] > values[node])
    return node - len(dims)


def _stack(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best_of_cell(queries: np.ndarray, floor: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, point, score) of the ``k`` largest inner products of each query that reach its
    floor; of equal ones the first points."""
    scores = queries @ points.T
    if len(points) > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        tied = scores == least
        room = k - (scores > least).sum(1, keepdims=True)
        keep = (scores > least) | tied & (np.cumsum(tied, axis=1) <= room)
    else:
        keep = np.ones(scores.shape, bool)
    query, point = np.nonzero(keep & (scores >= floor[:, None]))
    return query, point, scores[query, point]


def _place(classes: DataFrame, gauss: np.ndarray, confidence: float) -> tuple[DataFrame, object]:
    """Every vector with its ``cell``, and the routing of queries to cells."""
    spark, size = classes.sparkSession, len(gauss) - 1
    # Vectors whose lengths differ by less than a factor of 1.5 or so share a tree.
    scales = {r["scale"]: (r["n"], r["longest"]) for r in classes.groupBy("scale").agg(
        F.count("*").alias("n"), F.max("norm").alias("longest")).collect()}
    total = sum(n for n, _ in scales.values())
    per_cell = max(CELL, total / MAX_CELLS)

    def project(vectors: np.ndarray, longest: float) -> np.ndarray:
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.c_[vectors, lift] @ gauss

    drawn = F.pmod(F.xxhash64("class", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(SAMPLE_PER_CELL / per_cell, 1))
    sample, trees, first = classes.filter(drawn).select("scale", "vector").toPandas(), {}, 0
    for scale, (n, longest) in sorted(scales.items()):
        own = _stack(sample["vector"][sample["scale"] == scale], size)
        depth = max(math.ceil(math.log2(n / per_cell)), 0) if len(own) else 0
        trees[scale] = (first, longest, *kd_splits(project(own, longest), depth))
        first += 1 << depth
    shared = spark.sparkContext.broadcast((gauss, trees))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for scale, own in frame.groupby("scale"):
                start, longest, dims, values = shared.value[1][scale]
                at = project(_stack(own["vector"], size), longest)
                yield own.drop(columns="scale").assign(cell=start + kd_leaf(at, dims, values), at=list(at))

    placed = classes.select("class", "first", "vector", "scale").mapInPandas(
        place, "class long, first long, vector array<double>, cell long, at array<double>").checkpoint()
    boxes = placed.groupBy("cell").agg(*(f(F.col("at")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max)
                                         for i in range(PROJECTED))).orderBy("cell").toPandas()
    low, high = np.split(boxes.drop(columns="cell").to_numpy(), 2, axis=1)
    cells = boxes["cell"].to_numpy()
    starts = np.array([t[0] for t in trees.values()])
    longest = np.array([t[1] for t in trees.values()])[np.searchsorted(starts, cells, "right") - 1]
    routes = spark.sparkContext.broadcast((cells, low, high, longest ** 2, gauss[:-1], chi_square_quantile(confidence)))
    return placed.drop("at"), routes


def _route(routes, begin: int, end: int | None):
    """Send queries to those of their ``begin``-th to ``end``-th cells that can hold a better one."""
    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, low, high, longest, gauss, quantile = routes.value
        for frame in frames:
            for i in range(0, len(frame), BATCH):
                part = frame.iloc[i:i + BATCH]
                vectors, floor = _stack(part["vector"], len(gauss)), part["floor"].to_numpy()[:, None]
                at, away = vectors @ gauss, np.zeros((len(part), len(cells)))
                for d in range(PROJECTED):
                    p = at[:, d:d + 1]
                    away += np.maximum(np.maximum(low[:, d] - p, p - high[:, d]), 0) ** 2
                wanted = (vectors ** 2).sum(1, keepdims=True) + longest - 2 * floor  # squared distance of the k-th best
                order = np.argsort(away / PROJECTED - longest, axis=1, kind="stable")[:, begin:end]
                rows = np.arange(len(part))[:, None]
                query, place = np.nonzero((wanted[rows, order] >= 0) & (away[rows, order] <= quantile * wanted[rows, order]))
                yield part.iloc[query].assign(cell=cells[order[query, place]])

    return route


def _verify(size: int, k: int):
    """Exact scores of the queries that follow the vectors of their cell."""
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held, names, points = None, [], None, None
        for frame in frames:
            for key, part in frame.groupby(["cell", "share"], sort=False):
                if key != now:
                    now, held, points = key, [], None
                known, asking = part[part["floor"].isna()], part[part["floor"].notna()]
                if len(known):
                    held.append(known)
                if not len(asking) or not held:
                    continue
                if points is None:
                    names = pd.concat(held, ignore_index=True)
                    points = _stack(names["vector"], size)
                for i in range(0, len(asking), BATCH):
                    own = asking.iloc[i:i + BATCH]
                    q, p, score = best_of_cell(_stack(own["vector"], size), own["floor"].to_numpy(), points, k)
                    yield pd.DataFrame({"query": own["class"].to_numpy()[q], "class": names["class"].to_numpy()[p],
                                        "first": names["first"].to_numpy()[p], "score": score})

    return verify


def _search(asked: DataFrame, points: DataFrame, routes, size: int, k: int) -> DataFrame:
    """The ``k`` best of ``points`` for each distinct vector of ``asked(class, vector)``."""
    n_cells, begin = len(routes.value[0]), 0
    found = asked.sparkSession.createDataFrame([], "query long, class long, first long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first", "class")
    for end in ROUNDS:
        floors = found.groupBy(F.col("query").alias("class")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor"))
        sent = asked.join(floors, "class", "left").select("class", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")).mapInPandas(
            _route(routes, begin, end), "class long, vector array<double>, floor double, cell long").checkpoint()
        shares = broadcast_if_small(sent.groupBy("cell").agg(F.ceil(F.count("*") / SHARE).alias("shares")))
        columns = ["cell", "share", "class", "first", "vector", "floor"]
        queries = sent.join(shares, "cell").withColumns({
            "share": F.pmod(F.xxhash64("class"), F.col("shares")), "first": F.lit(0).cast("long")}).select(columns)
        known = points.join(shares, "cell").withColumns({
            "share": F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)), "floor": F.lit(None).cast("double")}).select(columns)
        new = known.union(queries).repartition("cell", "share").sortWithinPartitions(
            "cell", "share", F.col("floor").isNotNull(), "first").mapInPandas(
            _verify(size, k), "query long, class long, first long, score double")
        found = found.union(new).withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k).drop("r").checkpoint()
        begin = end
        if end is None or end >= n_cells:
            return found


def nearest_vectors(vectors: DataFrame, ask: Column, k: int = 20, confidence: float = 0.95, seed: int = 11,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``ask`` holds: query_id, ``rank``
    (from 1), the neighbour's id and ``score``, their inner product; equal ones are in
    order of the id."""
    shared_dir(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(ask, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull()).filter(usable)
    in_order = Window.partitionBy("vector").orderBy("id")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x))
    classes = (rows.withColumn("r", F.dense_rank().over(in_order)).filter(F.col("r") <= k + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
               .select(F.monotonically_increasing_id().alias("class"), F.col("ids")[0].alias("first"), "ids", "vector",
                       norm.alias("norm"), F.round(F.log2(norm)).cast("int").alias("scale")).checkpoint())
    size = classes.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    gauss = np.random.default_rng(seed).standard_normal((size + 1, PROJECTED))
    points, routes = _place(classes, gauss, confidence)
    asking = rows.filter("asks").select("id", "vector").distinct().join(classes.select("class", "vector"), "vector").select(
        "id", "class").checkpoint()
    asked = classes.join(asking.select("class").distinct(), "class", "left_semi").select("class", "vector")
    found = _search(asked, points, routes, size, k + 1)

    # Copies of a neighbour share its score. One more than k are kept, as the query may be one.
    near = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (found.join(classes.select("class", "ids"), "class").select("query", "score", F.explode("ids").alias("id"))
            .withColumn("r", F.row_number().over(near)).filter(F.col("r") <= k + 1)
            .groupBy(F.col("query").alias("class")).agg(F.array_sort(F.collect_list(F.struct("r", "id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k)
    return asking.join(best, "class").select("id", F.posexplode(others).alias("place", "b")).select(
        F.col("id").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score")
