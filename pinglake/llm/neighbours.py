"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

See Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008.
Each vector is represented by a ranked list of its nearest pivots, and is added to each pivot's
posting list along with that pivot's rank. A query reads the posting lists of its nearest pivots,
ranks the vectors by Spearman footrule distance, and reranks the top candidates by exact distance.

The index is a table of *segments*, each holding an inverted index of a few thousand vectors.
Vectors with the same nearest pivot form a Voronoi *cell*, and cells are assigned to segments in
order. Large cells are split by id hash, so hot pivots and duplicate vectors cannot cause skew.

A query first searches its *home* segment, the one it would be stored in. The results bound its
search radius, and segments outside that radius are pruned using the triangle inequality. Pruning
does not reduce recall. It skips most segments for clustered vectors, and none for uniform ones.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from pinglake.distributed.limits import get_broadcast_threshold
from pinglake.distributed.ranking import top_n_rows
from pinglake.llm.ragged import lengths_to_offsets
from pinglake.session import scoped_settings
from pinglake.workspace import stage

# Each segment column is a serialized array: the radius of each cell around its pivot, the vector
# ids, the vectors, and the three arrays of the inverted index.
_SEGMENT_COLUMNS = ("radii", "vec_ids", "vectors", "offsets", "members", "positions")
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Conservative bound on the rounding error of a squared distance, relative to the two squared norms.
_ROUNDING_TOLERANCE = 1e-9
# Number of queries whose footrule distances to a segment are held in memory at once.
_QUERY_BATCH_SIZE = 1024
# Each segment row is several megabytes, and Spark reads thousands of rows per batch by default.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}
# Likewise, the Parquet writer buffers 100 rows by default before its first page size check.
_SMALL_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


@dataclass(frozen=True)
class PermutationIndex:
    """A segmented index that represents each vector by its ``depth`` nearest pivots.

    ``home`` is an expression that computes a row's segment id from its ``vec_id`` and ``cell``.
    """

    pivots: np.ndarray
    depth: int
    home: Column
    segments: DataFrame


def build_index(
    vectors: DataFrame, n_pivots: int = 512, depth: int = 128, segment_rows: int = 4096
) -> PermutationIndex:
    """Index every ``embedding`` by its ``vec_id``. Sampling is only used to select the pivots.

    Pivots are selected by farthest point sampling from a sample of ``8 * n_pivots`` vectors.

    Vectors are dropped if they are null or all zeros, or have a null id, a null or non-finite
    component, or a dimension other than the most common one. Duplicate ids are resolved by keeping
    the lexicographically smallest vector. Other columns are ignored.
    """
    valid_df = _prepare_vectors(vectors)
    dim_counts_df = valid_df.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts_df.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(size("embedding") == dim)

    sample_df = valid_df.select("embedding").distinct().orderBy(xxhash64("embedding"))
    pivots = _sample_farthest_points(
        _to_matrix(sample_df.limit(8 * n_pivots).toArrow(), dim), n_pivots
    )
    pivots, depth = _order_by_nearest_neighbour(pivots), min(depth, len(pivots))
    valid_df = valid_df.withColumn("cell", _assign_cell(pivots))

    def index_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        points = _to_matrix(table, dim)
        points_f32 = points.astype(np.float32)
        stored_points = points_f32 if np.array_equal(points_f32, points) else points
        cells = table["cell"].to_numpy()
        radii = np.full(len(pivots), -np.inf)
        np.maximum.at(radii, cells, np.linalg.norm(points - pivots[cells], axis=1))
        arrays = [
            radii,
            table["vec_id"].to_numpy(),
            stored_points,
            *_build_inverted_index(points, pivots, depth),
        ]
        serialized = {
            name: [array.tobytes()]
            for name, array in zip(_SEGMENT_COLUMNS, arrays, strict=True)
        }
        return pa.table({"segment": table["segment"][:1], **serialized})

    home_segment = _assign_home_segment(
        valid_df, len(pivots), math.ceil(n_vectors / segment_rows)
    )
    schema = ", ".join(
        ["segment long", *(f"{name} binary" for name in _SEGMENT_COLUMNS)]
    )
    by_segment = valid_df.withColumn("segment", home_segment).groupBy("segment")
    with scoped_settings(vectors.sparkSession, _SMALL_PAGE_OPTIONS):
        segments_df = stage(by_segment.applyInArrow(index_segment, schema))
    return PermutationIndex(pivots, depth, home_segment, segments_df)


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 10, rerank: int = 128
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the schema and validation rules of `build_index`, and never match their own id.
    The score is the exact distance, with ties broken by the smaller id. In each segment, the top
    ``rerank`` candidates by footrule distance are reranked, and that number doubles until the
    results stop improving. The search therefore examines more candidates among near duplicates,
    whose pivot rankings are similar, and is exact if ``rerank`` is at least the segment size.

    Queries are sent in blocks that fit the broadcast threshold. Each block scans the index twice.
    """
    if not len(index.pivots):
        return queries.sparkSession.createDataFrame([], _RANKED_SCHEMA)
    dim = index.pivots.shape[1]
    queries = _prepare_vectors(queries).filter(size("embedding") == dim)
    block_rows = max(
        _QUERY_BATCH_SIZE,
        get_broadcast_threshold(queries.sparkSession) // (8 * (dim + k)),
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    result_dfs = []
    for block_id in range(n_blocks):
        block_df = queries.filter(pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id)
        query_block = (
            block_df.withColumn("cell", _assign_cell(index.pivots))
            .withColumn("home", index.home)
            .toArrow()
        )
        with scoped_settings(queries.sparkSession, _SMALL_READ_BATCH_CONF):
            result_dfs.append(
                stage(_search_block(index, query_block.sort_by("vec_id"), k, rerank))
            )
    return reduce(DataFrame.union, result_dfs)


def compute_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 10, rerank: int = 128
) -> float:
    """Return the recall@k of `search`, measured against a brute-force search."""
    ground_truth_df = search(index, queries, k, rerank=1 << 30)
    missed_df = ground_truth_df.join(
        search(index, queries, k, rerank), ["query_id", "vec_id"], "left_anti"
    )
    return 1 - missed_df.count() / max(1, ground_truth_df.count())


def _search_block(
    index: PermutationIndex, query_block: pa.Table, k: int, rerank: int
) -> DataFrame:
    def find_candidates(search_radii: np.ndarray) -> DataFrame:
        scan = _make_segment_scanner(
            query_block, search_radii, index.pivots, index.depth, k, rerank
        )
        return index.segments.mapInArrow(scan, _CANDIDATES_SCHEMA)

    home_candidates = find_candidates(np.full(len(query_block), -np.inf)).groupBy(
        "query_id"
    )
    bounds_df = home_candidates.agg(
        F.max("score").alias("reach"), count("*").alias("n")
    )
    valid_bounds = bounds_df.filter(col("n") == k).toArrow()
    search_radii = np.full(len(query_block), np.inf)
    search_radii[np.searchsorted(query_block["vec_id"], valid_bounds["query_id"])] = (
        valid_bounds["reach"]
    )
    top_k_df = top_n_rows(
        find_candidates(search_radii), [col("score"), col("vec_id")], k, ["query_id"]
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda component: F.abs(component) < math.inf)
    is_zero = forall(embedding, lambda component: component == 0)
    return stage(
        vectors.filter(col("vec_id").isNotNull() & is_finite & ~is_zero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
    )


def _assign_cell(pivots: np.ndarray) -> Column:
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        points = _to_matrix(pa.table({"embedding": embeddings}), pivots.shape[1])
        return pa.array(
            _shifted_squared_distances(points, pivots).argmin(axis=1), pa.int32()
        )

    return arrow_udf(find_nearest_pivot, "int")("embedding")


def _assign_home_segment(vectors: DataFrame, n_cells: int, n_segments: int) -> Column:
    """Return an expression that maps each vector to a segment id.

    Each cell gets a contiguous range with one slot per vector, and ids are hashed into that range.
    The slots are divided evenly among the segments.
    """
    cell_counts = dict(vectors.groupBy("cell").count().collect())
    offsets = lengths_to_offsets(
        np.array([cell_counts.get(cell, 1) for cell in range(max(1, n_cells))])
    )
    start, end = (lit(offsets)[col("cell") + step] for step in (0, 1))
    slot = start + pmod(xxhash64("vec_id"), end - start)
    return floor(slot / math.ceil(offsets[-1] / max(1, n_segments)))


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(-1, dim)


def _sample_farthest_points(points: np.ndarray, n: int) -> np.ndarray:
    """Select up to ``n`` pivots by farthest point sampling, which avoids near-duplicate pivots."""
    selected = []
    min_sq_distances = np.full(len(points), np.inf)
    sq_norms = np.square(points).sum(axis=1)
    for _ in range(min(n, len(points))):
        selected.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms - 2 * (points @ points[farthest]) + sq_norms[farthest],
        )
        min_sq_distances[farthest] = -np.inf
    return points[selected]


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots along a greedy nearest neighbour tour, so nearby cells share a segment."""
    distances = _shifted_squared_distances(pivots, pivots)
    tour = []
    for _ in range(len(pivots)):
        tour.append(distances[tour[-1]].argmin() if tour else 0)
        distances[:, tour[-1]] = np.inf
    return pivots[tour]


def _shifted_squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each pivot, minus the point's squared norm."""
    return np.square(pivots).sum(axis=1) - 2 * points @ pivots.T


def _distance_lower_bounds(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a lower bound on each point-to-pivot distance, allowing for rounding error."""
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(
        np.fmax((1 - _ROUNDING_TOLERANCE) * sq_norm_sums - 2 * points @ pivots.T, 0)
    )


def _build_inverted_index(
    points: np.ndarray, pivots: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return each pivot's posting list offset, and each posting's point index and pivot rank."""
    nearest_pivots = np.argsort(_shifted_squared_distances(points, pivots), axis=1)[
        :, :depth
    ].ravel()
    members, positions = np.divmod(np.argsort(nearest_pivots, kind="stable"), depth)
    offsets = lengths_to_offsets(np.bincount(nearest_pivots, minlength=len(pivots)))
    member_dtype, position_dtype = map(np.min_scalar_type, (len(points), depth))
    return [offsets, members.astype(member_dtype), positions.astype(position_dtype)]


def _unpack_segment(
    serialized: list[pa.Scalar], dim: int, depth: int
) -> list[np.ndarray]:
    """Deserialize a segment's arrays, inferring their dtypes from the buffer sizes."""
    vec_ids, vectors, offsets, *postings = (array.as_buffer() for array in serialized)
    vec_ids = np.frombuffer(vec_ids, np.int64)
    return [
        vec_ids,
        np.frombuffer(vectors, f"f{len(vectors) // (len(vec_ids) * dim)}").reshape(
            -1, dim
        ),
        np.frombuffer(offsets, np.int64),
        *(
            np.frombuffer(buffer, f"u{len(buffer) // (len(vec_ids) * depth)}")
            for buffer in postings
        ),
    ]


def _footrule_distances(
    query_postings: list[np.ndarray],
    segment_postings: list[np.ndarray],
    shape: tuple[int, int],
    depth: int,
) -> np.ndarray:
    """Compute query-to-point footrule distances, ranking missing pivots at position ``depth``.

    Each distance starts at the maximum and is reduced for every pivot the two rankings share.
    """
    distances = np.full(shape, depth * (depth + 1), np.int32)
    position_weights = 2 * np.arange(depth, 0, -1, dtype=np.int16)
    for pivot in np.flatnonzero(np.diff(query_postings[0])):
        (query_indices, query_positions), (point_indices, point_positions) = (
            [column[offsets[pivot] : offsets[pivot + 1]] for column in postings]
            for offsets, *postings in (query_postings, segment_postings)
        )
        point_weights = np.zeros(shape[1], np.int16)
        point_weights[point_indices] = position_weights[point_positions]
        distances[query_indices] -= np.minimum(
            position_weights[query_positions, None], point_weights
        )
    return distances


def _rerank_candidates(
    query: np.ndarray, points: np.ndarray, candidates: np.ndarray, k: int, rerank: int
) -> tuple[np.ndarray, np.ndarray]:
    top_k = candidates[:0]
    scores = np.zeros(0)
    n_scored = 0
    while len(batch := candidates[n_scored : max(2 * n_scored, rerank)]):
        merged = np.append(top_k, batch)
        distances = np.append(
            scores, np.sqrt(np.square(points[batch] - query).sum(axis=1))
        )
        order = np.lexsort((merged, distances))[:k]
        if order.max() < len(top_k):
            break
        top_k = merged[order]
        scores = distances[order]
        n_scored = n_scored + len(batch)
    return top_k, scores


def _make_segment_scanner(
    query_block: pa.Table,
    search_radii: np.ndarray,
    pivots: np.ndarray,
    depth: int,
    k: int,
    rerank: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that yields each query's top ``k`` per batch of segments.

    Each query searches its home segment and any segment that may hold a vector within its radius.
    """
    query_ids = query_block["vec_id"].to_numpy()
    home_segments = query_block["home"].to_numpy()
    queries = _to_matrix(query_block, pivots.shape[1])

    def search_segments(query_slice: slice, segments: pa.RecordBatch) -> pa.RecordBatch:
        batch_query_ids = query_ids[query_slice]
        pivot_distances = _distance_lower_bounds(queries[query_slice], pivots)
        # Each row holds a query's running top k, then the current segment's. NaN marks empty slots.
        scores = np.full((len(batch_query_ids), 2 * k), np.nan)
        neighbour_ids = np.zeros(scores.shape, np.int64)
        for segment_id, cell_radii, *serialized in zip(*segments.columns, strict=True):
            lower_bounds = (
                pivot_distances - np.frombuffer(cell_radii.as_buffer())
            ).min(axis=1)
            active_rows = np.flatnonzero(
                (home_segments[query_slice] == segment_id.as_py())
                | (lower_bounds <= search_radii[query_slice])
            )
            if not len(active_rows):
                continue
            vec_ids, points, *segment_postings = _unpack_segment(
                serialized, pivots.shape[1], depth
            )
            query_postings = _build_inverted_index(
                queries[query_slice][active_rows], pivots, depth
            )
            footrules = _footrule_distances(
                query_postings,
                segment_postings,
                (len(active_rows), len(vec_ids)),
                depth,
            )
            for row, query_footrules in zip(active_rows, footrules, strict=True):
                candidates = np.argsort(query_footrules, kind="stable")
                candidates = candidates[vec_ids[candidates] != batch_query_ids[row]]
                top_k, distances = _rerank_candidates(
                    queries[query_slice][row], points, candidates, k, rerank
                )
                slots = row, slice(k, k + len(top_k))
                neighbour_ids[slots], scores[slots] = vec_ids[top_k], distances
            order = np.lexsort((neighbour_ids, scores))
            neighbour_ids = np.take_along_axis(neighbour_ids, order, 1)
            scores = np.take_along_axis(scores, order, 1)
            scores[:, k:] = np.nan
        rows, slots = np.nonzero(~np.isnan(scores))
        return pa.record_batch(
            {
                "query_id": batch_query_ids[rows],
                "vec_id": neighbour_ids[rows, slots],
                "score": scores[rows, slots],
            }
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batches:
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                yield search_segments(slice(start, start + _QUERY_BATCH_SIZE), segments)

    return scan
