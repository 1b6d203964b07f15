"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what toxic text says and other
text doesn't, one on ordinary text.  A window of text is compressed with each;
the bytes that the toxic dictionary saves over the ordinary one say how much the
window resembles toxic text.  Windows are single words, so that one insult in a
long document counts as much as in a short one.  A document's distance is the
sum of its two largest savings, and a threshold calibrated on labelled rows
turns it into a score.

Every window carries a fixed tail that both dictionaries hold.  Without it,
zstandard stores such short inputs uncompressed and the lengths say nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.tables import held_out, named, read, schema_of

TAIL = bytes(range(1, 32)) + bytes(range(128, 160))
# Bytes from which a saving counts; a stray match of a few letters saves less.
LEAST_SAVED = 3
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibrated distance at which a text is toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 4.5
    slope: float = 1.0


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of either class: ``(doc_id, text, toxic)``.

    Rows come in the order of a hash of their id.  An id with several labels is
    toxic if one of them says so.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class))
    # At most 2 * per_class rows of an id and a label.
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id")


def train(sample: DataFrame, most_words: int = 4000, evidence: float = 12.0) -> ToxicityModel:
    """Dictionaries from a labelled sample ``(text, toxic)``.

    A word counts once for each word that follows it, so that copies of a
    document add nothing.  The toxic dictionary takes words whose log-likelihood
    gain from the toxic class is at least ``evidence``; the ordinary one takes
    the most frequent words of ordinary text.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    pairs = sample.select("toxic", words.alias("w")).select(
        "toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.slice(
            F.concat("w", F.array(F.lit(""))), 2, F.size("w") + 1).alias("next"))).alias("p")) \
        .select("toxic", "p.word", "p.next").distinct()
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"),
                                       F.sum(1 - F.col("toxic")).alias("ordinary"))
    total = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not total[0] or not total[1]:
        return ToxicityModel(b"", b"", threshold=math.inf)
    share = total[0] / (total[0] + total[1])
    gain = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("ordinary")) * share))
    typical = (counts.where((F.col("toxic") > 0) & (gain >= evidence)
                            & (F.col("toxic") / total[0] >= 8 * (F.col("ordinary") + 0.5) / total[1]))
               .orderBy(gain.desc(), "word").limit(most_words).collect())
    frequent = counts.where("ordinary > 0").where(~(gain >= evidence) | (F.col("toxic") == 0)).orderBy(
        F.desc("ordinary"), "word").limit(most_words).collect()

    def content(rows: list) -> bytes:
        return (" " + " ".join(r["word"] for r in reversed(rows)) + " ").encode() + TAIL

    return ToxicityModel(content(typical), content(frequent))


class Distances(dict):
    """Bytes that the toxic dictionary saves on a word; each distinct word is compressed once."""

    def __init__(self, model: ToxicityModel, most_words: int = 500_000):
        super().__init__()
        settings = zstd.ZstdCompressionParameters(
            compression_level=3, window_log=18, hash_log=17, chain_log=17, search_log=7, min_match=5,
            strategy=zstd.STRATEGY_LAZY2, target_length=64, write_content_size=False,
            write_checksum=False, write_dict_id=False, format=zstd.FORMAT_ZSTD1_MAGICLESS)

        def compressor(content: bytes):
            trained = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            return zstd.ZstdCompressor(dict_data=trained, compression_params=settings).compress

        self.toxic, self.ordinary = compressor(model.toxic), compressor(model.ordinary)
        self.most_words = most_words

    def __missing__(self, word: str) -> int:
        window = f" {word} ".encode() + TAIL
        if len(self) >= self.most_words:
            self.clear()
        saved = self[word] = len(self.ordinary(window)) - len(self.toxic(window))
        return saved

    def of(self, text: str) -> int:
        largest = nlargest(2, [self[w] for w in LETTERS.findall(text.lower())])
        return sum(saved for saved in largest if saved >= LEAST_SAVED)


def distances(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``distance`` for its column ``text``, which is dropped."""
    kept = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = Distances(model) if model.toxic else None
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = [float(measured.of(t.as_py() or "")) if measured is not None else 0.0 for t in texts]
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(found, pa.float64())],
                                  [*kept, "distance"])

    return docs.mapInArrow(measure, schema_of(docs, kept, "distance double"))


def calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """The model with the threshold that separates the labelled sample best.

    Both classes weigh the same.  The threshold lies midway between the last
    distance taken as ordinary and the first taken as toxic.
    """
    counts = distances(sample.select("text", "toxic"), model).groupBy("distance").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).orderBy("distance").collect()
    steps = np.array([r["distance"] for r in counts])
    toxic = np.array([r["toxic"] for r in counts], float)
    ordinary = np.array([r["n"] for r in counts], float) - toxic
    if not toxic.sum() or not ordinary.sum() or len(steps) < 2:
        return model
    right = ordinary.cumsum()[:-1] / ordinary.sum() + 1 - toxic.cumsum()[:-1] / toxic.sum()
    best = int(right.argmax())
    return ToxicityModel(model.toxic, model.ordinary, float(steps[best] + steps[best + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """A model from a bounded sample: at most ``per_class`` toxic and as many ordinary texts.

    Rows whose id is held out are never learnt from.  Without labelled rows of
    both classes the model calls nothing toxic.
    """
    sample = labelled_sample(docs, labels, per_class)
    model = train(sample)
    return calibrate(sample, model) if model.toxic else model


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """``doc``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every text.

    ``docs`` needs ``text``; ``doc`` is a struct of its columns ``carry``, so
    that no name can clash.  Null and empty texts have no windows and the lowest
    score.  Repeated rows score alike.  An empty table gives an empty result.
    """
    slim = docs.select(F.struct(*[named(c) for c in carry]).alias("doc"), docs["text"].alias("text"))
    score = F.lit(0.0) if math.isinf(model.threshold) else \
        1 / (1 + F.exp((model.threshold - F.col("distance")) * model.slope))
    return distances(slim, model).select("doc", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read(spark, folder, "documents")
    model = fit(docs, read(spark, folder, "labels"))
    return score_toxicity(docs, model, ["doc_id"]).select("doc.doc_id", "score", "predicted").select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
