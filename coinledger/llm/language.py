"""Language identification by the nearest of several centroids per language.

A text becomes the counts of its byte trigrams, hashed into a fixed number of
bins, damped, weighted by inverse document frequency and scaled to length one.
Each language has a few centroids, found by clustering its sample, so that
different registers of one language need not share a mean.  The language of the
most similar centroid wins; texts too far from every centroid are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinledger.llm.tables import held_out, named, read, schema_of

BINS = 4096
# Python's \w also holds signs that are numbers but not digits, such as ½ and ².
WORD_SIGN = re.compile(r"[^\W\d_]")
# ASCII digits, punctuation and white space all separate words.
TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of languages over weighted trigram bins."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray


def has_letter(text: str) -> bool:
    return any(sign.group().isalpha() for sign in WORD_SIGN.finditer(text))


def trigram_counts(text: str) -> np.ndarray:
    """Damped counts of a text's trigram bins; runs of separators count as one."""
    words = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(TO_SPACE).split()) + b" "
    b = np.frombuffer(words, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BINS, np.float32)
    code = (b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761)
    return np.log1p(np.bincount(code >> np.uint32(20), minlength=BINS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; the first ones lie far from each other."""
    centroids = unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = unit(np.vstack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else c
                                    for k, c in enumerate(centroids)]))
    return centroids


def fit(docs: DataFrame, per_language: int = 400, most_rows: int = 8000,
        clusters: int = 3) -> LanguageModel:
    """Centroids from a bounded sample of ``(doc_id, text, lang)``.

    At most ``per_language`` texts of a language and ``most_rows`` in all, by a
    hash of their id.  Held-out ids, null languages and texts without a letter
    are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= per_language).orderBy("place", "lang").limit(most_rows)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang.as_py(), trigram_counts(text.as_py()).tobytes())
                    for lang, text in zip(batch.column(0), batch.column(1), strict=True)
                    if has_letter(text.as_py())]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()),
                                   pa.array([r[1] for r in rows], pa.binary())], ["lang", "counts"])

    sample = (docs.where(F.col("text").isNotNull()).select("doc_id", "lang", "text")
              .join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
              .select("lang", "text").mapInArrow(vectors, "lang string, counts binary").collect())
    sample.sort(key=lambda r: (r["lang"], r["counts"]))
    if not sample:
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32))
    counts = np.stack([np.frombuffer(r["counts"], np.float32) for r in sample])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows, langs = unit(counts * weights), np.array([r["lang"] for r in sample])
    found = [(lang, c) for lang in sorted(set(langs)) for c in cluster(rows[langs == lang], clusters)]
    return LanguageModel([lang for lang, _ in found], np.stack([c for _, c in found]).astype(np.float32),
                         weights)


def identify(docs: DataFrame, model: LanguageModel, carry: list[str],
             least_similarity: float = 0.2) -> DataFrame:
    """``doc``, ``lang_pred``, ``score`` and ``far`` of every text.

    ``docs`` needs ``text``; ``doc`` is a struct of its columns ``carry``.
    ``score`` is the cosine to the nearest centroid, ``far`` tells that it is
    below ``least_similarity``: the text resembles no learnt language, and
    callers may reject it.  A null text or one without a letter is ``und`` with
    score 0, as is every text when nothing could be learnt.  Equal similarities
    go to the language that comes first by name.
    """
    slim = docs.select(F.struct(*[named(c) for c in carry]).alias("doc"), docs["text"].alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                if model.languages and has_letter(text):
                    vector = trigram_counts(text) * model.weights
                    near = model.centroids @ (vector / max(float(np.linalg.norm(vector)), 1e-12))
                    langs.append(model.languages[int(near.argmax())])
                    scores.append(min(1.0, max(0.0, float(near.max()))))
                else:
                    langs.append("und")
                    scores.append(0.0)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()),
                                   pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"])

    return slim.mapInArrow(predict, schema_of(slim, ["doc"], "lang_pred string, score double")).select(
        "doc", "lang_pred", "score", (F.col("score") < least_similarity).alias("far"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, far."""
    docs = read(spark, folder, "documents")
    return identify(docs, fit(docs), ["doc_id"]).select("doc.doc_id", "lang_pred", "score", "far").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "far")
