"""Score text quality by how much better a text compresses with good than with bad examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import small_batches, table, text_bytes

SIZES = "raw long, with_good long, with_bad long"


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compressors(good: bytes, bad: bytes, level: int = 3) -> list[zstandard.ZstdCompressor]:
    return [zstandard.ZstdCompressor(level=level, dict_data=_dictionary(examples)) for examples in (good, bad)]


def text_sizes(texts: list[bytes], with_good: zstandard.ZstdCompressor, with_bad: zstandard.ZstdCompressor) -> list[list[int]]:
    """The texts' sizes raw and compressed with either dictionary."""
    return [list(map(len, texts)), *([len(c.compress(t)) for t in texts] for c in (with_good, with_bad))]


def compressed_sizes(rows: DataFrame, good: bytes, bad: bytes, level: int = 3) -> DataFrame:
    """Replace the last column, ``text``, by its size raw and compressed with either dictionary."""
    kept = rows.drop("text")
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept.schema] + [SIZES])
    names = [*kept.columns, "raw", "with_good", "with_bad"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = compressors(good, bad, level)
        for batch in small_batches(batches):
            sizes = text_sizes(text_bytes(batch.column(batch.num_columns - 1)), *compress)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(s, pa.int64()) for s in sizes)],
                names=names,
            )

    return rows.select(*kept.columns, "text").mapInArrow(measure, schema)


def size_terms(raw: np.ndarray, with_good: np.ndarray, with_bad: np.ndarray) -> np.ndarray:
    """The normalised size difference, with what its meaning depends on: compression ratio and length.

    All products of up to three of them are terms of the calibration.
    """
    difference = (with_bad - with_good) / (with_bad + with_good)
    base = np.column_stack([difference, with_good / (raw + 20), np.log(raw + 1) / 10])
    terms = [np.ones(len(base))]
    for i in range(3):
        terms.append(base[:, i])
        for j in range(i, 3):
            terms.append(base[:, i] * base[:, j])
            terms += [base[:, i] * base[:, j] * base[:, k] for k in range(j, 3)]
    return np.column_stack(terms)


@dataclass
class QualityModel:
    """Example texts as compression dictionaries, and the calibration of the size difference."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, raw: np.ndarray, with_good: np.ndarray, with_bad: np.ndarray) -> np.ndarray:
        terms = (size_terms(raw, with_good, with_bad) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(terms @ self.weights, -30, 30)))


def logistic_fit(terms: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps that are halved until they help."""

    def loss(w: np.ndarray) -> float:
        z = terms @ w
        return float(np.logaddexp(0, z).sum() - labels @ z + ridge / 2 * w @ w)

    weights = np.zeros(terms.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (p - labels) + ridge * weights
        bend = (terms * (p * (1 - p))[:, None]).T @ terms + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    examples: int = 200,
    example_chars: int = 1000,
) -> QualityModel | None:
    """Learn from labelled documents (``labels``: doc_id, quality 0 or 1).

    About ``sample_rows`` labelled rows are used at most, half of each label where there are enough:
    those whose id has a hash below a threshold.  About ``examples`` excerpts of ``example_chars``
    characters per label form the dictionaries; the calibration reads the whole texts of the other rows, and only
    their sizes reach the driver.  None if either label has no row.
    """
    count = {r.quality: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    if len(count) < 2:
        return None
    part = F.when(F.col("quality") == 1, min(1.0, sample_rows / 2 / count[1])).otherwise(min(1.0, sample_rows / 2 / count[0]))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < part * 1_000_000
    chosen = labels.where(F.col("quality").isin(0, 1) & drawn).select("doc_id", "quality").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    place = F.expr(f"1 + pmod(xxhash64(doc_id), greatest(length(text) - {example_chars}, 0) + 1)").cast("int")
    shares = [min(1.0, examples / min(count[value], sample_rows / 2)) for value in (0, 1)]
    # examples themselves compress too well to calibrate with
    example = F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1_000_000)) < 1_000_000 * F.when(
        F.col("quality") == 1, shares[1]
    ).otherwise(shares[0])
    parts = rows.where(example).select("quality", F.substr("text", place, F.lit(example_chars)).alias("part")).na.drop().collect()
    good, bad = ("\n".join(sorted(r.part for r in parts if r.quality == value)).encode() for value in (1, 0))
    sizes = compressed_sizes(rows.where(~example), good, bad).select("quality", "raw", "with_good", "with_bad").toPandas()
    if sizes.quality.nunique() < 2:  # too few rows to hold any back
        sizes = compressed_sizes(rows, good, bad).select("quality", "raw", "with_good", "with_bad").toPandas()
    if sizes.quality.nunique() < 2:
        return None
    terms = size_terms(*(sizes[c].to_numpy(float) for c in ("raw", "with_good", "with_bad")))
    mean, spread = terms.mean(0), terms.std(0) + 1e-9
    mean[0], spread[0] = 0, 1
    target = sizes.quality.to_numpy(float)
    weights = logistic_fit((terms - mean) / spread, target)
    # the sample has more of the rare label than the corpus: put the odds back
    weights[0] += np.log(count[1] / count[0]) - np.log(target.sum() / (len(target) - target.sum()))
    return QualityModel(good, bad, mean, spread, weights)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1, higher where quality 1 is likelier.

    Null and empty texts are scored as texts of length 0; repeated rows are scored each on its own.
    Without a model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    sizes = compressed_sizes(docs.select("doc_id", "text"), model.good, model.bad)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.probability(*numbers))], names=["doc_id", "score"]
            )

    return sizes.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: one id in five, by its checksum, is held out for measuring."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, learnt from the labels that aren't held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = score_quality(docs, fit_quality(docs, learning_labels(labels)))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.3) -> DataFrame:
    """The rows whose quality score reaches ``threshold``, with all their columns.

    Each row is judged by its own text as it is read, whether it has an id or not.  All rows stay if the
    labels don't hold both values.
    """
    model = fit_quality(docs, learning_labels(table(spark, root, "labels")))
    if model is None:
        return docs
    place = docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = compressors(model.good, model.bad)
        for batch in small_batches(batches):
            sizes = text_sizes(text_bytes(batch.column(place)), *compress)
            yield batch.filter(pa.array(model.probability(*(np.array(s, float) for s in sizes)) >= threshold))

    return docs.mapInArrow(choose, docs.schema)
