"""Whitening of embeddings: coordinates along the strongest components, each with variance one.

Entries become whole numbers (``scale`` times the entry, rounded down), so means and
deviations are exact. The covariance of the different vectors is added up on the
executors; only this matrix, whose size is that of one vector squared, reaches the driver.
There spectral divide and conquer splits it: the polar factor of the covariance less a
shift, found by the QDWH iteration, gives the projectors on the directions of more and of
less variance than the shift, and each part is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import use_package
from lakeshore.session import fresh_folder

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps on QR factorisations."""
    x, low, n = a / np.linalg.norm(a), EPS, len(a)
    for _ in range(12):  # from ``low`` up to one takes seven
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new, low = (new + new.T) / 2, min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        change, x = np.abs(new - x).max(), new
        if change < 1e-14 * n and 1 - low < 10 * EPS:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if all eigenvalues agree."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    for part in (0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):  # another shift where one hits an eigenvalue
        above = (np.eye(n) + polar_factor(a - (mean + part * spread) * np.eye(n))) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < n and np.abs(above @ above - above).max() < 1e-10:
            break
    else:
        return None
    bases = []
    for projector, size in ((above, rank), (np.eye(n) - above, n - rank)):
        basis = np.random.default_rng(0).standard_normal((n, size))
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis)
        bases.append(basis)
    return bases[0], bases[1]


def components(a: np.ndarray, wanted: int) -> np.ndarray:
    """Unit eigenvectors (columns) of a symmetric matrix for its ``wanted`` highest eigenvalues, highest first."""
    if wanted <= 0 or len(a) == 1 or (bases := _halves(a)) is None:
        return np.eye(len(a))[:, : max(wanted, 0)]
    high, low = bases
    first = high @ components(high.T @ a @ high, min(wanted, high.shape[1]))
    if wanted <= high.shape[1]:
        return first
    return np.hstack([first, low @ components(low.T @ a @ low, wanted - high.shape[1])])


def _matrix(x: pa.Array, width: int) -> np.ndarray:
    """Stored vectors as rows of ``width`` numbers, with zeros at the end of shorter ones."""
    return np.frombuffer(b"".join([v.ljust(8 * width, b"\0") for v in x.to_pylist()]), "<i8").reshape(-1, width)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str, width: int) -> np.ndarray:
    """The sum of what ``of`` gives for the vectors of each batch, added up on the executors."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [of(_matrix(batch["x"], width)).ravel() for batch in batches]:
            total = sum(found)
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    sums = vectors.select("x").mapInArrow(parts, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def whiten(vectors: DataFrame, wanted: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Coordinates of each vector along the ``wanted`` strongest components.

    Returns, for each row and component: ``id``, ``component`` (from 1), ``n`` (different
    vectors), ``deviation`` (squared distance of n times the vector from the sum of the
    different ones, a 64-bit number), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of the results is from the identity at most).

    Rows whose vector is null or holds a null, infinite or undefined entry are left out.
    Repeated rows are returned each, but count once in means and covariance. Shorter vectors
    are taken to end in zeros. A component without variance can't be whitened and is left
    out, so a table whose vectors are all equal gives no rows, as does an empty one.
    """
    spark = vectors.sparkSession
    use_package(spark)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, xs = [], []
            for name, vector in zip(batch["id"].to_pylist(), batch["vector"]):
                if vector.values is None or vector.values.null_count:
                    continue
                entries = vector.values.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(entries).all():
                    ids.append(name)
                    xs.append(np.trim_zeros(np.floor(scale * entries).astype("<i8"), "b").tobytes())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "x": pa.array(xs, pa.binary())})

    def stored(df: DataFrame, label: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path := fresh_folder(spark, label))
        return spark.read.schema(df.schema).parquet(path)

    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"))
    rows = stored(rows.mapInArrow(whole, "id long, x binary"), "vectors")
    different = stored(rows.select("x").distinct(), "different-vectors")
    n, size = different.agg(F.count("*"), F.max(F.length("x"))).first()
    width = (size or 0) // 8
    axes, variance, total = np.zeros((width, 0)), np.zeros(0), 0.0
    sums = np.zeros(0, np.int64)
    if width:
        sums = _total(different, lambda x: x.sum(axis=0), "long", width)
        centred = lambda x: x - sums / n
        covariance = _total(different, lambda x: centred(x).T @ centred(x), "double", width).reshape(width, width) / n
        covariance, total = (covariance + covariance.T) / 2, float(np.trace(covariance))
        axes = components(covariance, min(wanted, width))
        variance = np.einsum("ik,ij,jk->k", axes, covariance, axes)
        axes, variance = axes[:, variance > 1e-12 * total], variance[variance > 1e-12 * total]
    k, error = len(variance), 0.0
    whitener = axes / np.sqrt(variance)
    if k:
        products = _total(different, lambda x: (centred(x) @ whitener).T @ (centred(x) @ whitener), "double", width).reshape(k, k)
        error = float(np.abs(products / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            x = _matrix(batch["x"], width)
            columns = {
                "id": batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))),
                "n": pa.array(np.full(len(x) * k, n)),
                "deviation": pa.array(np.repeat(((n * x - sums) ** 2).sum(axis=1), k)),
                "whitened": pa.array(((x - sums / n) @ whitener).ravel()),
                "explained": pa.array(np.tile(variance / total, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, error)),
            }
            yield pa.record_batch(columns)

    return rows.mapInArrow(project, "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
