"""Toxicity scores from how well short stretches of text compress with two zstandard dictionaries.

One dictionary is trained on toxic texts, one on ordinary ones. A stretch that the toxic one shortens
more holds what toxic texts say and others don't. The gains of all different stretches of a text are
counted. Labelled texts calibrate which gains matter, and how much each does.

Frames this short are stored unshortened unless something long matches. A marker that both
dictionaries end with therefore precedes every stretch, so that each further match shows in the length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loadlens.llm.columns import free_prefix
from loadlens.llm.learning import calibrate, in_fold, label_share, labelled_texts, logistic, shift_to_share
from loadlens.llm.texts import small_batches
from loadlens.sources.tables import read_table

MARKER = b"#0123456789abcdefghijklmnopqrstuv#"
#: Matches are not looked for in a frame's last eight bytes, so these stand there.
TAIL = b" $<2>4(6)"
#: A stretch is as many whole words as fit in 17 bytes, or one longer word.
STRETCH = re.compile(rb".{1,17}(?= )| [^ ]+", re.DOTALL)
#: A gain matters if its log-odds of coming from a toxic text are over this.
LEAST_WEIGHT = 0.5
#: Gains are counted from LEAST_GAIN to MOST_GAIN bytes; those beyond count as these.
LEAST_GAIN, MOST_GAIN = -4, 11
GAINS = MOST_GAIN - LEAST_GAIN + 1

#: Beginnings of words that dictionaries are made of have SHORTEST to LONGEST characters, or are shorter words.
SHORTEST, LONGEST = 4, 12
#: A beginning is typical of toxic texts if words that start so follow so many different words there, and TYPICAL
#: times as many as in as many ordinary texts. Copies of one text repeat a word after the same word only.
LEAST_CONTEXTS, LEAST_SHARE, TYPICAL = 8, 0.005, 6
#: A longer beginning stands for a shorter one if it has this share of its uses.
SAME_USES = 0.6
DICTIONARY_WORDS = 2_000

#: About so many labelled texts are learned from, half of each label.
LEARN_ROWS = 12_000
THRESHOLD = 0.5


def compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary is these words, the last the cheapest to refer to.

    Its search finds every word of the dictionary. Faster ones keep one place per hash and lose words of large dictionaries.
    """
    content = " ".join(["", *words, ""]).encode() + MARKER
    settings = zstandard.ZstdCompressionParameters.from_level(
        13, source_size=80, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_BTOPT,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)


def count_gains(text: str | None, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """How many different stretches of a text gain LEAST_GAIN to MOST_GAIN bytes by the toxic dictionary."""
    plain = b" ".join([b"", *(text or "").lower().encode().split(), b""])
    short, long = toxic.compress, ordinary.compress
    gains = [len(long(s)) - len(short(s)) for s in (MARKER + x + TAIL for x in set(STRETCH.findall(plain)))]
    return np.bincount(np.clip(np.array(gains, dtype=np.int64), LEAST_GAIN, MOST_GAIN) - LEAST_GAIN, minlength=GAINS)


class ToxicityModel(NamedTuple):
    toxic_words: list[str]
    ordinary_words: list[str]
    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, gains: np.ndarray) -> np.ndarray:
        return gains @ self.weights / np.sqrt(np.maximum(1, gains.sum(axis=1)))


def most_specific(uses: dict[str, int]) -> list[str]:
    """The beginnings of words without those that a longer one stands for, the commonest first."""
    longer: dict[str, int] = {}
    for text, n in uses.items():
        for k in range(1, len(text)):
            longer[text[:k]] = max(n, longer.get(text[:k], 0))
    return sorted((x for x, n in uses.items() if longer.get(x, 0) < SAME_USES * n), key=lambda x: (-uses[x], x))


def train_dictionaries(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Beginnings of words for the toxic and for the ordinary dictionary.

    Words are built from stems, so it is these that the labels mark. Both dictionaries end with what texts
    say commonly, so that common words stand as near, cost as much in both and hide no gain. Before it, the
    toxic one has what is typical of toxic texts.
    """
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
    pairs = sample.select("label", words.alias("w")).where(F.size("w") > 1).select("label", F.explode(F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("before"), F.slice("w", 2, F.size("w") - 1).alias("word"))).alias("p"))
    length = F.length("word")
    lengths = F.sequence(F.least(F.lit(SHORTEST), length), F.least(F.lit(LONGEST), length))
    starts = pairs.select("label", "p.*").distinct().groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")).select(
        F.explode(F.transform(lengths, lambda n: F.substr("word", F.lit(1), n))).alias("start"), "toxic", "ordinary")
    contexts = starts.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    scale = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    typical = (contexts.where(F.col("toxic") >= max(LEAST_CONTEXTS, LEAST_SHARE * sizes.get(1, 0)))
               .where(F.col("toxic") > TYPICAL * scale * (F.col("ordinary") + 1))
               .orderBy(F.desc("toxic"), "start").limit(LONGEST * DICTIONARY_WORDS).collect())
    marks = most_specific({r.start: r.toxic for r in typical})[:DICTIONARY_WORDS]
    common = contexts.orderBy(F.desc("ordinary"), "start").limit(LONGEST * max(1, len(marks))).collect()
    ordinary = most_specific({r.start: r.ordinary for r in common})[: max(1, len(marks))][::-1]
    return [*reversed(marks), *ordinary], ordinary


def gains_of(texts: DataFrame, toxic_words: list[str], ordinary_words: list[str]) -> DataFrame:
    """Label and counted gains of labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary = compressor(toxic_words), compressor(ordinary_words)
        for batch in batches:
            gains = [count_gains(x.as_py(), toxic, ordinary) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(gains, pa.list_(pa.int64()))], ["label", "gains"])

    return texts.select("text", "label").mapInArrow(count, "label int, gains array<bigint>")


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = LEARN_ROWS) -> ToxicityModel:
    """Learn ``labels.toxic`` from a bounded sample: dictionaries on one half of it, weights on the other."""
    sample = labelled_texts(docs, labels, "toxic", most_rows)
    first = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    toxic_words, ordinary_words = train_dictionaries(sample.where(first))
    rows = gains_of(sample.where(~first), toxic_words, ordinary_words).collect()
    gains = np.array([r.gains for r in rows], dtype=np.int64).reshape(-1, GAINS)
    known = np.array([r.label for r in rows], dtype=np.int64)
    seen = [gains[known == value].sum(axis=0) + 1.0 for value in (1, 0)]
    weights = np.log(seen[0] / seen[0].sum()) - np.log(seen[1] / seen[1].sum())
    model = ToxicityModel(toxic_words, ordinary_words, np.maximum(weights - LEAST_WEIGHT, 0), 0.0, 0.0)
    slope, shift = calibrate(model.margins(gains), known)
    return model._replace(slope=slope, shift=shift + shift_to_share(known, label_share(labels, "toxic")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` with, in the column ``into``, the chance that the text is toxic (0 to 1).

    Null and empty texts have no stretches and get the chance of a text without gains. A model learned
    without labels scores all texts alike. Repeated rows are each scored, and only the text is looked at.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c.lower() != into.lower()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        toxic, ordinary = compressor(known.toxic_words), compressor(known.ordinary_words)
        for batch in batches:
            gains = np.array([count_gains(x.as_py(), toxic, ordinary) for x in batch.column("text")]).reshape(-1, GAINS)
            chances = logistic(known.slope * known.margins(gains) + known.shift)
            yield from small_batches([pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(chances, pa.float64())], [*names, into])])

    kept = docs.select(*names)
    return kept.mapInArrow(score, StructType([*kept.schema, StructField(into, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that are more likely toxic than not, by what ``labels`` teach."""
    chance = f"{free_prefix(docs)}toxicity"
    return score_toxicity(docs, learn(docs, labels), chance).where(F.col(chance) < THRESHOLD).drop(chance)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out fifth."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), in_fold("doc_id", 5, 0)
    model = learn(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
