"""Identify the language of texts with a filter that maps letter n-grams to sets of languages.

One Bloom filter serves all languages: each of its slots is a bitmask with a bit for every language, so one look-up
per n-gram answers for all of them at once. A text's hits are counted per language and corrected for the share of
false positives that the filling of that language's bits makes likely. The language with the most hits wins.

The filter is fitted on a bounded sample of labelled documents and applied to every whole text. A text that is null or
has no letter is `und` with score 0, and so is every text when nothing is labelled. Repeated rows are scored alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import read_documents
from fleetlens.llm.textblocks import byte_blocks

#: Labelled documents per language that the filter is fitted on, and n-grams kept for each language.
SAMPLE_DOCUMENTS = 500
GRAMS_PER_LANGUAGE = 20_000
#: A language has an n-gram if it uses it at least so often, against the language that uses it most.
LEAST_RELATIVE_RATE = 0.1
GRAM_BYTES = 4
SLOT_BITS = 18
HASHES = (0x9E3779B1, 0x85EBCA77)
#: Languages whose bits share one mask; more languages take further masks.
MASK_BITS = 64
UNKNOWN = "und"
#: ASCII bytes that are no letters all count as a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def letter_grams(lowered: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of whole texts as integers, with the n-gram offsets of each text, block by block."""
    for _, _, data, offsets in byte_blocks(lowered):
        data = _LETTERS[data].astype(np.uint32)
        grams = np.zeros(max(0, len(data) - GRAM_BYTES + 1), np.uint32)
        for k in range(GRAM_BYTES):
            grams |= data[k:k + len(grams)] << np.uint32(8 * k)
        yield grams, offsets


def lowered(texts: pa.Array) -> pa.Array:
    """Lower-cased texts between spaces, so that first and last words have edges and no text is shorter than a gram."""
    return pa.array([f"  {t.lower()}  " if t else "    " for t in texts.to_pylist()], pa.large_string())


@dataclass
class LanguageFilter:
    """Slots of language bitmasks, and how likely each language's bits answer for an n-gram never added."""

    languages: list[str]
    masks: list[np.ndarray]
    false_hits: np.ndarray

    @staticmethod
    def slots(grams: np.ndarray, hash_no: int) -> np.ndarray:
        return grams * np.uint32(HASHES[hash_no]) >> np.uint32(32 - SLOT_BITS)

    @classmethod
    def build(cls, grams_by_language: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams_by_language)
        masks = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(languages), MASK_BITS)]
        false_hits = np.zeros(len(languages))
        for k, language in enumerate(languages):
            bit = np.uint64(1) << np.uint64(k % MASK_BITS)
            for h in range(len(HASHES)):
                masks[k // MASK_BITS][cls.slots(grams_by_language[language].astype(np.uint32), h)] |= bit
            false_hits[k] = np.mean((masks[k // MASK_BITS] & bit) != 0) ** len(HASHES)
        return cls(languages, masks, false_hits)

    def shares(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams that each language has. Texts must have at least one n-gram."""
        ends = np.minimum(offsets[1:] - GRAM_BYTES + 1, len(grams))
        counts = ends - offsets[:-1]
        bounds = np.column_stack([offsets[:-1], ends]).ravel()
        bounds = bounds[:-1] if bounds[-1] == len(grams) else bounds
        found = np.zeros((len(counts), len(self.languages)))
        first, second = self.slots(grams, 0), self.slots(grams, 1)
        for m, mask in enumerate(self.masks):
            answers = mask[first] & mask[second]
            for k in range(m * MASK_BITS, min(len(self.languages), (m + 1) * MASK_BITS)):
                hit = (answers >> np.uint64(k % MASK_BITS)).astype(np.uint8) & np.uint8(1)
                found[:, k] = np.add.reduceat(hit, bounds, dtype=np.int64)[::2]
        shares = found / counts[:, None]
        return np.clip((shares - self.false_hits) / np.maximum(1 - self.false_hits, 1e-9), 0, 1)


def fit_filter(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
               grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Fit on the most frequent n-grams of `sample_documents` documents of each language.

    `labelled` has doc_id, text and lang. The driver receives at most `grams_per_language` n-grams a language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    mixed = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (known.select("doc_id", "lang").withColumn("n", F.row_number().over(mixed))
              .where(F.col("n") <= sample_documents).select("doc_id", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text")
            for language in sorted(set(languages)):
                own = lowered(texts.filter(pa.array(languages == language)))
                for grams, _ in letter_grams(own):
                    values, counts = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                         pa.array(counts.astype(np.int64))], ["lang", "gram", "count"])

    often = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    counted = (known.join(F.broadcast(sample), ["doc_id", "lang"], "left_semi").select("lang", "text")
               .mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram")
               .agg(F.sum("count").alias("count")).withColumn("n", F.row_number().over(often))
               .where(F.col("n") <= grams_per_language))
    kept = counted.select("lang", "gram", "count").toPandas()
    rate = kept["count"] / kept.groupby("lang")["count"].transform("sum")
    kept = kept[rate >= LEAST_RELATIVE_RATE * rate.groupby(kept["gram"]).transform("max")]
    return LanguageFilter.build({lang: rows.to_numpy() for lang, rows in kept.groupby("lang")["gram"]})


def judged(texts: pa.Array, model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
    if model.languages and lettered.any():
        own = lowered(texts.filter(pa.array(lettered)))
        shares = np.concatenate([model.shares(*block) for block in letter_grams(own)])
        names[lettered] = np.array(model.languages, object)[shares.argmax(1)]
        scores[lettered] = shares.max(1)
    return names, scores


def predict_language(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Add `lang_pred` and `score` to `docs`, from the column `text` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judged(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no filter is fitted on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, base_dir)
    model = fit_filter(docs.where(~held_out(F.col("doc_id"))))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def known_language_only(docs: DataFrame, least_score: float = 0.2) -> DataFrame:
    """Keep the documents whose text reads as one of the corpus's languages; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_filter(docs.where(~held_out(F.col("doc_id")))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judged(batch.column("text"), shared.value)
            yield batch.filter(pa.array((names != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
