"""Quality filters based on the fertility and related metrics of public tokenizers.

Garbled, all-caps or templated text produces unusually many tokens, triggers byte fallback or has low
token entropy. Typical values vary by language and script, so each has its own bands (accepted ranges),
either fitted from the corpus quartiles or supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tickloom.llm import arrays, frames
from tickloom.llm.sentence_pieces import PieceModel
from tickloom.llm.words import WordCache, Words, count_repeated_lines, make_word_encoder
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
    "Katakana",
)
ENTROPY_WINDOW = 128
RESOLUTION = 1000
# Minimum margins below Q1 and above Q3 for each metric's band. None leaves that side unbounded.
MARGINS = {
    "chars_per_token": (0.25, 1.5),
    "fallback_share": (None, 0.1),
    "entropy": (0.08, None),
}
# Limits applied to every text. They allow for scripts in which every character falls back to four byte tokens.
HARD_LIMITS = {"chars_per_token": (0.15, 16.0), "entropy": (0.25, np.inf)}
BAND_SCHEMA = "struct<measure: string, low: double, high: double>"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Vocabulary:
    """``start`` creates a per-task encoder from distinct words to ids. ``is_byte`` flags partial-character tokens."""

    start: Callable[[], Callable[[pa.Array], pa.ListArray]]
    is_byte: np.ndarray

    @classmethod
    def of_sentencepiece(cls, model_bytes: bytes) -> Vocabulary:
        model = PieceModel(model_bytes)

        def encode(words: pa.Array) -> pa.ListArray:
            return model.encode_words(pc.binary_join_element_wise(b"", words, b" "))

        return cls(lambda: encode, np.isin(np.arange(model.size), model.byte_ids))

    @classmethod
    def of_byte_level_bpe(cls, model_bytes: bytes) -> Vocabulary:
        tokenizer = Tokenizer.from_buffer(model_bytes)
        decoder = decoders.ByteLevel()
        pieces = (
            decoder.decode([tokenizer.id_to_token(token_id)])
            for token_id in range(tokenizer.get_vocab_size())
        )
        return cls(
            lambda: make_word_encoder(model_bytes),
            np.array(["�" in text for text in pieces]),
        )


def window_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's normalized token entropy, computed over evenly sized windows to be independent of length."""
    token_counts = np.diff(offsets)
    n_windows = np.maximum(token_counts // ENTROPY_WINDOW, 1)
    row = np.repeat(np.arange(len(token_counts)), n_windows)
    position = arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
    sizes = (token_counts[row] + position) // n_windows[row]
    id_bits = int(ids.max(initial=0)).bit_length()
    window_keys = (
        np.arange(
            len(sizes), dtype=np.uint32 if len(sizes) << id_bits < 2**32 else np.uint64
        )
        << id_bits
    )
    keys = np.sort(np.repeat(window_keys, sizes) | ids)
    # A token that occurs n times in a window produces n - 1 sorted keys equal to their predecessor.
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    runs = arrays.run_offsets(duplicates)
    counts = np.diff(runs) + 1
    redundancy = np.bincount(
        row[duplicates[runs[:-1]] >> id_bits],
        counts * np.log2(counts),
        len(token_counts),
    )
    max_entropy = np.bincount(
        row, sizes * np.log2(np.maximum(sizes, 1)), len(token_counts)
    )
    return np.where(max_entropy > 0, 1 - redundancy / np.maximum(max_entropy, 1), 0.0)


def detect_dominant_scripts(words: Words) -> list[str]:
    """Return each text's most common word-initial script, or ``Other``. Ties go to the first in ``SCRIPTS``."""
    pattern = regex.compile(
        "|".join(rf"(\p{{{script}}})" for script in SCRIPTS) + r"|(\p{L})"
    )
    codes, initials = arrays.factorize(
        pc.utf8_slice_codeunits(words.distinct.cast(pa.string()), 0, 1)
    )
    scripts = np.array(
        [
            match.lastindex if (match := pattern.match(c)) else 0
            for c in initials.to_pylist()
        ],
        np.int64,
    )
    width = len(SCRIPTS) + 2
    flat_indices = (
        arrays.row_indices(words.offsets) * width + scripts[codes][words.codes]
    )
    votes = np.bincount(flat_indices, minlength=len(words.counts) * width).reshape(
        -1, width
    )[:, 1:]
    return np.array([*SCRIPTS, "Other"])[
        np.where(votes.any(1), votes.argmax(1), -1)
    ].tolist()


def measure(docs: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Return each row's ``lang``, ``script``, base counts, ``base_failed`` and ``measures`` by vocabulary and metric.

    Words are tokenized individually with a leading space, so layout has no effect. ASCII punctuation counts
    toward tokens but not characters in ``chars_per_token``. All counts and metrics are 0 for a text with no words.
    """
    metric_names = [
        f"{vocabulary}.{name}" for vocabulary in vocabularies for name in MARGINS
    ]

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordCache(
            *(vocabulary.start() for vocabulary in vocabularies.values())
        )
        is_symbol, is_punct = (
            np.isin(np.arange(256), list(charset))
            for charset in (SYMBOLS, punctuation.encode())
        )
        for batch in arrays.slice_batches(batches, "text"):
            words, values = Words(batch["text"]), []
            chars = words.characters()
            content_chars = chars - words.count_bytes(is_punct.take(words.data))
            for vocabulary, ids_per_word in zip(
                vocabularies.values(), tokenize(words.distinct)
            ):
                ids, offsets = words.expand(ids_per_word)
                n_tokens = np.maximum(np.diff(offsets), 1)
                n_fallbacks = arrays.row_sums(vocabulary.is_byte.take(ids), offsets)
                values += [
                    content_chars / n_tokens,
                    n_fallbacks / n_tokens,
                    window_entropy(ids, offsets),
                ]
            n_symbols = words.count_bytes(is_symbol.take(words.data))
            counts = [
                words.counts,
                chars,
                n_symbols,
                count_repeated_lines(batch["text"]),
                words.repeated(),
            ]
            values = arrays.lists(
                np.column_stack(values).ravel(),
                np.arange(len(batch) + 1) * len(metric_names),
            )
            columns = [
                batch["doc_id"],
                batch["lang"],
                detect_dominant_scripts(words),
                *counts,
                values,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang", "script", *BASE_COUNT_COLUMNS, "measures"]
            )

    sanitized = docs.select(
        "doc_id", "lang", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    counts_ddl = ", ".join(f"{name} long" for name in BASE_COUNT_COLUMNS)
    metrics = frames.texts(
        sanitized, F.col("lang").cast("string").alias("lang")
    ).mapInArrow(
        measure_batches,
        f"doc_id long, lang string, script string, {counts_ddl}, measures array<double>",
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    metric_map = F.map_from_arrays(F.lit(metric_names), "measures")
    return metrics.withColumns(
        {
            "measures": metric_map,
            "base_failed": (F.col("n_words") < MIN_WORDS) | repetitive,
        }
    )


def fit_bands(
    metrics: DataFrame, fence: float = 3.0, min_documents: int = 20
) -> DataFrame:
    """Fit ``low`` and ``high`` bounds per ``population`` and ``measure`` on the documents that pass the base rules.

    A population is ``lang:<name>`` or ``script:<name>`` and needs at least ``min_documents``. Its band extends
    beyond the quartiles by ``fence`` times the interquartile range, or by the metric's margin if that is larger.
    """
    populations = F.array(
        F.concat(F.lit("lang:"), "lang"), F.concat(F.lit("script:"), "script")
    )
    values = metrics.filter(~F.col("base_failed")).withColumn(
        "population", F.explode(F.array_compact(populations))
    )
    values = values.select(
        "population", F.explode("measures").alias("measure", "value")
    )
    histogram = values.groupBy(
        "population", "measure", F.round(F.col("value") * RESOLUTION).alias("step")
    ).count()
    quartiles = F.percentile(
        F.col("step") / RESOLUTION, [0.25, 0.75], F.col("count")
    ).alias("quartiles")
    stats = histogram.groupBy("population", "measure").agg(
        quartiles, F.sum("count").alias("n")
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    metric = F.substring_index("measure", ".", -1)

    def fence_width(side: int) -> Column:
        margin = F.coalesce(
            *(F.when(metric == key, margins[side]) for key, margins in MARGINS.items()),
            F.lit(np.inf),
        )
        return F.greatest(fence * (q3 - q1), margin)

    bounds = (q1 - fence_width(0)).alias("low"), (q3 + fence_width(1)).alias("high")
    return stats.filter(F.col("n") >= min_documents).select(
        "population", "measure", *bounds
    )


def apply_rules(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    bands: DataFrame | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Run ``measure`` on each row, then add the list of ``out_of_band`` metrics and a ``kept`` flag.

    A row is checked against the bands for its ``lang``, falling back to its script if the language is null or has
    no bands. ``HARD_LIMITS`` always apply, regardless of population size. Bounds are inclusive. Null and empty
    texts fail the base rules. Duplicate rows and rows with a null id are all counted and each get a result.
    """
    metrics = frames.store(measure(docs, vocabularies), scratch)
    bands = fit_bands(metrics) if bands is None else bands
    band_list = F.sort_array(F.collect_list(F.struct("measure", "low", "high"))).alias(
        "bands"
    )
    population_bands = frames.store(bands.groupBy("population").agg(band_list), scratch)
    rows = metrics
    for column in ("lang", "script"):
        keyed = rows.withColumn(
            "population", F.concat(F.lit(f"{column}:"), F.coalesce(column, F.lit("")))
        )
        band_lookup = population_bands.withColumnRenamed("bands", f"{column}_bands")
        rows = skew_join(keyed, band_lookup, ["population"], "doc_id", "left")
    limits = [
        (f"{vocabulary}.{name}", *band)
        for vocabulary in vocabularies
        for name, band in HARD_LIMITS.items()
    ]
    hard_limits = F.array(
        *(F.struct(*map(F.lit, limit)).cast(BAND_SCHEMA) for limit in limits)
    )
    checks = F.concat(F.coalesce("lang_bands", "script_bands", F.array()), hard_limits)
    violations = F.filter(
        checks,
        lambda band: ~F.try_element_at("measures", band.measure).between(
            band.low, band.high
        ),
    )
    rows = rows.withColumn("out_of_band", F.array_distinct(violations.measure))
    kept = ~F.col("base_failed") & (F.size("out_of_band") == 0)
    return rows.select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        kept.alias("kept"),
        "script",
        "measures",
        "out_of_band",
    )
