"""Maximum inner product search with binary quantization, based on Gao and Long, "RaBitQ" (2024).

Each vector is mean-centred, randomly rotated and quantized to its sign bits. Together with three scalars, these
bits give an unbiased estimate of any inner product and an error bound. A vector is reranked with its exact score
only if the estimate's upper bound could reach the query's current top k.

Vectors and queries are hash-partitioned into blocks of bounded size, and each pair of blocks is searched
independently, emitting only its top k per query. Only the centroid and a seed are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, strings_to_bytes
from tallyhouse.llm.corpus import read_embeddings, materialise
from tallyhouse.llm.workers import get_lengths, map_batches
from tallyhouse.operators.newest import top_per_key
from tallyhouse.storage.folders import Folder

# Low-dimensional vectors are projected up to this many dimensions, since the error scales as 1 / sqrt(code length).
MIN_CODE_BITS = 256

# Error bound in standard deviations. A borderline top-k vector may be missed if its error exceeds this.
CONFIDENCE = 2.5

# Approximate number of code bits per block, which also bounds the number of vector components in it.
BLOCK_BITS = 1 << 22

_QUERIES_AT_ONCE, _ROUNDING = 128, 1e-6
_METADATA_FILE = "index.json"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors as binary codes and estimates inner products from them."""

    centre: np.ndarray
    bits: int
    seed: int

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's bit-packed ``code`` and its estimator factors: ``scale``, ``shift`` and ``spread``."""
        residuals = vectors - self.centre
        rotated = self._rotate(residuals)
        sq_norms = np.square(residuals).sum(axis=1)
        scale = np.divide(
            sq_norms,
            np.abs(rotated).sum(axis=1),
            out=np.zeros(len(vectors)),
            where=sq_norms > 0,
        )
        spread = np.sqrt(
            np.maximum(self.bits * scale**2 - sq_norms, 0) / (self.bits - 1)
        )
        code = np.packbits(rotated > 0, axis=1)
        return {
            "code": code,
            "scale": scale,
            "shift": residuals @ self.centre,
            "spread": spread,
        }

    def estimate(
        self,
        queries: np.ndarray,
        code: np.ndarray,
        scale: np.ndarray,
        shift: np.ndarray,
        spread: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with the encoded vectors, and their standard errors."""
        signs = np.unpackbits(code, axis=1).astype(np.float32).T * 2 - 1
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = queries[start : start + _QUERIES_AT_ONCE]
            norms = np.linalg.norm(batch - self.centre, axis=1)
            directions = (
                self._rotate(batch - self.centre) / np.where(norms, norms, 1)[:, None]
            )
            for query, norm, dot_products in zip(
                batch, norms, directions.astype(np.float32) @ signs
            ):
                yield dot_products * scale * norm + shift + query @ self.centre, spread * norm

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ _random_rotation(len(self.centre), self.bits, self.seed)


@dataclass(frozen=True)
class CodeIndex:
    """A search index holding the valid vectors with their codes, the row count and the quantizer."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, min_code_bits: int = MIN_CODE_BITS, seed: int = 0
) -> CodeIndex:
    """Build a quantized index from ``vec_id`` and ``embedding`` rows, centred on the mean vector.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component.
    Shorter vectors are treated as zero-padded, and identical rows are deduplicated.
    """
    vectors = materialise(_filter_valid_vectors(vectors))
    dim_stats_df = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col"), F.count("*"))
    )
    dim_stats = sorted(dim_stats_df.collect()) or [(0, 0.0, 0)]
    size = dim_stats[0][2]
    # Round to remove floating-point differences caused by summation order.
    centroid = np.array(
        [float(f"{total / max(size, 1):.6g}") for _, total, _ in dim_stats]
    )
    quantizer = Quantizer(
        centroid, 64 * math.ceil(max(min_code_bits, len(centroid)) / 64), seed
    )
    schema = f"{vectors.schema.toNullable().toDDL()}, code binary, scale double, shift double, spread double"
    return CodeIndex(
        materialise(map_batches(vectors, partial(_encode_batches, quantizer), schema)),
        size,
        quantizer,
    )


def save_index(index: CodeIndex, index_dir: str) -> None:
    """Save an index to a new directory for reuse. The metadata file is written last and marks it complete."""
    index.rows.write.parquet(f"{index_dir}/rows")
    metadata = {
        "centre": index.quantizer.centre.tolist(),
        "bits": index.quantizer.bits,
        "seed": index.quantizer.seed,
    }
    Folder(index.rows.sparkSession, index_dir).publish_json(
        _METADATA_FILE, {"size": index.size, **metadata}
    )


def load_index(spark: SparkSession, index_dir: str) -> CodeIndex:
    """Load an index written by ``save_index``."""
    if not (metadata := Folder(spark, index_dir).read_json(_METADATA_FILE)):
        raise FileNotFoundError(f"{index_dir} holds no finished index")
    quantizer = Quantizer(
        np.array(metadata["centre"]), metadata["bits"], metadata["seed"]
    )
    return CodeIndex(
        spark.read.parquet(f"{index_dir}/rows"), metadata["size"], quantizer
    )


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours by inner product for each valid query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties go to the
    smaller id, and a query's own id is excluded. Rows that share an id are deduplicated, keeping the highest score.
    """
    queries, block_rows = materialise(_filter_valid_vectors(queries)), max(
        1, block_bits // index.quantizer.bits
    )
    min_blocks = math.isqrt(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_stripes, num_bands = (
        max(min_blocks, math.ceil(size / block_rows))
        for size in (index.size, queries.count())
    )
    vector_blocks = _replicate_to_blocks(
        index.rows, "stripe", num_stripes, "band", num_bands
    ).groupBy("stripe", "band")
    query_blocks = _replicate_to_blocks(
        queries, "band", num_bands, "stripe", num_stripes
    ).groupBy("stripe", "band")
    quantizer = index.quantizer

    def search_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _search_block(quantizer, k, confidence, queries, vectors)

    hits = query_blocks.cogroup(vector_blocks).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    pair_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_per_key(
        pair_scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings by inner product, using those whose id is a multiple of ``query_every`` as queries."""
    vectors = read_embeddings(spark, data_dir)
    return search(
        build_index(vectors), vectors.where(F.col("vec_id") % query_every == 0), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct valid rows. These hash independently, so repeated ids or vectors can't skew a block."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    return (
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("bigint"), "embedding")
        .distinct()
    )


def _replicate_to_blocks(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash-partition rows into blocks and replicate each row once per block on the other side of the cogroup."""
    df = df.withColumn(
        block_col,
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast("int"),
    )
    return df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _encode_batches(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        encoded = quantizer.encode(
            _to_matrix(batch["embedding"], len(quantizer.centre))
        )
        code = to_binary_array(
            encoded["code"].ravel(), np.arange(len(batch) + 1) * (quantizer.bits // 8)
        )
        yield encoded | {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "code": code,
        }


def _search_block(
    quantizer: Quantizer,
    k: int,
    confidence: float,
    queries: pa.Table,
    vectors: pa.Table,
) -> pa.Table:
    if not len(queries) or not len(vectors):
        return _RESULT_SCHEMA.empty_table()
    query_matrix, embeddings = (
        _to_matrix(t["embedding"].combine_chunks(), len(quantizer.centre))
        for t in (queries, vectors)
    )
    ids = vectors["vec_id"].to_numpy()
    code = strings_to_bytes(vectors["code"].combine_chunks())[0].reshape(
        len(vectors), -1
    )
    estimates = quantizer.estimate(
        query_matrix,
        code,
        *(vectors[name].to_numpy() for name in ("scale", "shift", "spread")),
    )
    results = []
    for query_id, query, (estimate, std_error) in zip(
        queries["vec_id"].to_pylist(), query_matrix, estimates
    ):
        is_not_self = ids != query_id
        shortlist = np.argpartition(-estimate, min(2 * k, len(ids) - 1))[: 2 * k + 1]
        _, scores = _rerank(
            query, embeddings, ids, shortlist[is_not_self[shortlist]], k
        )
        threshold = (
            scores[-1] - _ROUNDING * abs(scores[-1]) if len(scores) == k else -np.inf
        )
        is_candidate = estimate + confidence * std_error >= threshold
        is_candidate[shortlist] = True
        top_ids, scores = _rerank(
            query, embeddings, ids, np.flatnonzero(is_candidate & is_not_self), k
        )
        results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _rerank(
    query: np.ndarray,
    embeddings: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids among the candidate rows, and their exact scores."""
    # Sum left to right so identical vectors get identical scores regardless of their position in the matrix.
    scores = np.cumsum(embeddings[candidates] * query, axis=1)[:, -1]
    ids = ids[candidates]
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


@lru_cache(maxsize=1)
def _random_rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``dimension`` rows of a uniformly random orthogonal matrix."""
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimension))
    )
    return (orthogonal * np.sign(np.diag(triangular))).T
