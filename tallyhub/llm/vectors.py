"""Exact range join of embedding vectors with equal labels by cosine similarity.

A cosine of at least c is a distance of at most sqrt(2 - 2c) between unit
vectors, so the join is one in a metric space.  Pivots cut each label's vectors
into cells.  The triangle inequality tells how far a neighbour can be from a
vector's cell border, which decides into which other cells it is copied.
Each cell then finds all neighbours of its own vectors without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.components import connected_components
from tallyhub.session import run_dir

CELL_ROWS = 2048
MAX_PIVOTS = 20_000
ASSIGN_ROWS = 512


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all of one length."""
    if not len(vectors):
        return np.empty((0, 1))
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(usable: DataFrame, radius: float) -> DataFrame:
    """``space, cell, home`` and the vector: once at home, and once in each cell whose vectors it may be near."""
    chosen = usable.where(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(CELL_ROWS)) == 0).limit(MAX_PIVOTS)
    pivots: dict[int, list] = {}
    for row in chosen.select("space", "embedding").toLocalIterator():
        pivots.setdefault(row.space, []).append(row.embedding)
    shared = usable.sparkSession.sparkContext.broadcast({s: _unit(pa.array(sorted(p))) for s, p in pivots.items()})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            for space, start in ((s, k) for s in np.unique(spaces).tolist() for k in range(0, int((spaces == s).sum()), ASSIGN_ROWS)):
                rows = batch.take(pa.array(np.flatnonzero(spaces == space)[start : start + ASSIGN_ROWS]))
                at = shared.value.get(space)
                if at is None:
                    row, cell, home = np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64), np.ones(rows.num_rows, bool)
                else:
                    closeness = _unit(rows.column("embedding")) @ at.T
                    nearest = closeness.argmax(axis=1)
                    between = np.sqrt(np.maximum(2 - 2 * at[nearest] @ at.T, 1e-30))
                    to_border = (closeness[np.arange(len(nearest)), nearest][:, None] - closeness) / between
                    row, cell = np.nonzero(to_border <= radius + 1e-6)
                    home = cell == nearest[row]
                yield rows.take(pa.array(row)).append_column("cell", pa.array(cell)).append_column("home", pa.array(home))

    return usable.mapInArrow(assign, "key long, space long, copies long, embedding array<float>, cell long, home boolean")


def _block_links(least_cosine: float):
    """Compare one block of a cell's own vectors with one block of all vectors in the cell."""

    def compare(table: pa.Table) -> pa.Table:
        own = table.filter(table.column("own")).combine_chunks()
        other = table.filter(pc.invert(table.column("own"))).combine_chunks()
        if not own.num_rows or not other.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        sides = [_unit(side.column("embedding").combine_chunks()) for side in (own, other)]
        near = sides[0] @ sides[1].T >= least_cosine
        keys, others = own.column("key").to_numpy(), other.column("key").to_numpy()
        root = keys.copy()
        far = np.iinfo(np.int64).max
        while True:
            seen = np.where(near, root[:, None], far).min(axis=0, initial=far)
            new = np.where(near, np.minimum(seen, others)[None], far).min(axis=1, initial=far)
            new = np.minimum(new, root)
            if (new == root).all():
                break
            root = new
        links = near @ other.column("copies").to_numpy()
        touched = near.any(axis=0)
        return pa.table({
            "key": np.concatenate([keys, others[touched]]),
            "links": np.concatenate([links, np.zeros(touched.sum(), np.int64)]),
            "root": np.concatenate([root, np.minimum(seen, others)[touched]]),
        })

    return compare


def vector_links(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    Returns one row per row of ``vectors`` (``vec_id, embedding, label``):
    ``vec_id, n_links, component_id, kept``.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id that links reach, and
    the row with that id is kept.  Vectors that are null, empty or zero, hold
    null or non-finite components, or have no label link with nothing; so do
    vectors of different length.  Equal vectors are compared once, with their
    number.  A cell of any size is compared in blocks of ``CELL_ROWS``.
    """
    spark = vectors.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "vectors")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    keyed = stored(vectors.select(
        F.col("vec_id").cast("long"), vector.cast("array<float>").alias("embedding"),
        F.when(usable, F.xxhash64("label", F.size(vector))).alias("space"), F.when(usable, F.xxhash64("label", vector)).alias("key"),
    ))
    distinct = stored(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.first("space").alias("space"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    ))
    members = stored(_cells(distinct, float(np.sqrt(2 - 2 * least_cosine))))
    blocks = members.groupBy("space", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("blocks"))
    members = members.join(blocks, ["space", "cell"])
    block = F.pmod(F.xxhash64("key", F.lit(2)), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["space", "cell", "key", "copies", "embedding"]
    own = members.where("home").select(*columns, block.alias("i"), every.alias("j"), F.lit(True).alias("own"))
    other = members.select(*columns, every.alias("i"), block.alias("j"), F.lit(False).alias("own"))
    found = stored(own.union(other).groupBy("space", "cell", "i", "j").applyInArrow(
        _block_links(least_cosine), "key long, links long, root long"
    ))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    rows = keyed.select("vec_id", "key").join(links, "key", "left").join(grouped.withColumnRenamed("node", "key"), "key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "key"))
    smallest = rows.where("key IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return rows.join(smallest, "component", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
