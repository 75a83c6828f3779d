"""Whitening of embeddings: their strongest directions, uncorrelated and of equal variance.

The covariances come from variances alone, by polarisation: the variance of the sum of two
dimensions exceeds the sum of their variances by twice their covariance. Vectors are whole
numbers here, so the squares add up exactly, in any order and any split of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import stable
from ledgerloom.sources.tables import load

SCALE, SHIFT = 1024, 100_000  # an entry c becomes the whole number floor(SCALE * c) + SHIFT
LARGEST = 1e9  # entries beyond it count as not finite
ROWS = 4096  # vectors that are squared at once


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``; ``axes`` has a column for each component, its
    unit eigenvector over the root of its eigenvalue; ``explained`` its share of all variance."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]


def usable(vector: str) -> Column:
    """True for vectors without a null, infinite or absurdly large entry."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))), F.lit(False))


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(list(vectors)).astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def column_totals(rows: DataFrame, vector: str, sums: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``sums`` of blocks of whole-numbered vectors, added up exactly over all rows."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: np.ndarray | int = 0
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                total = total + sums(whole_numbers(batch[vector].iloc[start:start + ROWS])).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"at": range(len(total)), "total": [Decimal(int(x)) for x in total]})

    found = (rows.select(vector).mapInPandas(blocks, "at int, total decimal(38,0)")
             .groupBy("at").agg(F.sum("total").alias("total")).collect())
    return [int(row.total) for row in sorted(found)]


def squares_of_pair_sums(centred: np.ndarray) -> np.ndarray:
    """Sums over the rows of (a + b) squared, for every dimension a and each from it on as b.
    Numbers that 64 bits may not hold are squared as Python's own."""
    if len(centred) and int(np.abs(centred).max()) ** 2 * 4 * len(centred) >= 1 << 63:
        centred = centred.astype(object)
    columns = np.ascontiguousarray(centred.T)
    return np.concatenate([((columns[i:] + columns[i]) ** 2).sum(axis=1) for i in range(len(columns))])


def fit(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors of the commonest length (of equally common ones, the
    largest); None if there are none. Directions without variance are no components.

    Two passes over the vectors: their sums, then the squares of the centred dimensions and
    of their sums. The driver gets one number for each pair of dimensions.
    """
    vectors = rows.filter(usable(vector))
    common = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    vectors = vectors.filter(F.size(vector) == size)
    sums = column_totals(vectors, vector, lambda block: block.sum(axis=0))
    centre = np.array([round(s / n) for s in sums])
    left = [s - n * int(c) for s, c in zip(sums, centre)]  # what rounding the centres leaves
    squares = iter(column_totals(vectors, vector, lambda block: squares_of_pair_sums(block - centre)))
    # n^2 times the variance of each pair's sum; a dimension with itself has four times its own.
    spread = [[0] * size for _ in range(size)]
    for i in range(size):
        for j in range(i, size):
            spread[i][j] = n * next(squares) - (left[i] + left[j]) ** 2
    own = [spread[i][i] // 4 for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (spread[i][j] - own[i] - own[j]) / (2 * n * n)
    values, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > values.max() * size * np.finfo(float).eps]
    axes = directions[:, order] / np.sqrt(values[order])
    total = sum(own) / (n * n)
    return Whitening(n, tuple(sums), axes, tuple(float(values[k] / total) for k in order))


def transform(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows that ``model`` can judge (usable vectors of its length), with ``whitened``,
    one number for each component, and ``deviation``: the sum over the dimensions of the
    squares of n times the number less the sum of all. It is null beyond 38 digits. Columns
    of these names are replaced."""
    n, sums, axes = model.n, np.array(model.sums, object), model.axes

    def batch(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        off = whole_numbers(vectors).astype(object) * n - sums
        squares = [int(x) for x in (off * off).sum(axis=1)]
        return pd.DataFrame({"deviation": [Decimal(x) if x < 10 ** 38 else None for x in squares],
                             "whitened": list((off / n).astype(np.float64) @ axes)})

    batch.__annotations__ = {"vectors": pd.Series, "return": pd.DataFrame}
    judged = F.pandas_udf(batch, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    others = [c for c in rows.columns if c not in ("deviation", "whitened")]
    return (rows.filter(usable(vector) & (F.size(vector) == len(sums)))
            .select(F.struct(*others).alias("row"), judged(vector).alias("new"))
            .select("row.*", "new.deviation", "new.whitened"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*(F.covar_pop(F.get("whitened", i), F.get("whitened", j)).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """A row for each usable embedding and component, with the measured error of the whole."""
    rows = load(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit(rows, components=components)
    if model is None or not model.explained:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    whitened = stable(transform(rows, model).drop("embedding"))
    error = identity_error(whitened, len(model.explained))
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                    F.get(F.array(*map(F.lit, model.explained)), F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
