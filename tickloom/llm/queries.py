"""Named queries that run each operator with production settings on the ``documents`` dataset of a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    exact_dedup,
    fertility,
    fill_in_middle,
    frames,
    importance,
    line_dedup,
    packing,
    quality_classifier,
    sentence_pieces,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from tickloom.sources import datasets
from tickloom.sources.scratch import ScratchDir

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
# (pattern, replacement) pairs, applied in order: hidden content and navigation, line-ending tags, other tags, entities.
MARKUP_REPLACEMENTS = (
    (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)",
        "",
    ),
    (r"(?i)(?:\s?</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>)++", "\n"),
    (r"<[a-zA-Z/!][^<>]*+>", ""),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&(?:apos|#39|#x27);", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(datasets.location(data_dir, name))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's sequence, offset and token id checksum."""
    vocabulary = frames.read_vocabulary(PACKING_VOCABULARY)
    pieces = packing.tokenize(docs, vocabulary, SEQUENCE_TOKENS, by_word=True)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def score_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the quality of ``docs``. They have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    return quality_classifier.score(
        docs, quality_classifier.train(docs, labels), host="source", path="lang"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's pieces into 2,048-token sequences using best-two-fit."""
    return pack_documents(read(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = simhash.find_near_duplicates(
        read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and the other documents from the same source."""
    return score_document_quality(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )


def page_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each row in ``pages`` from its text and the other pages on the same host and path.

    The classifier is trained on the labelled ``documents``, and markup is stripped from pages before scoring.
    """
    model = quality_classifier.train(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )
    text = reduce(
        lambda html, rule: F.regexp_replace(html, *rule),
        MARKUP_REPLACEMENTS,
        F.col("html"),
    )
    pages = read(spark, data_dir, "pages").withColumns(
        {"doc_id": F.col("page_id"), "text": F.btrim(text, F.lit("\n"))}
    )
    scored = quality_classifier.score(
        pages, model, *quality_classifier.parse_host_and_path("url")
    )
    return scored.withColumnRenamed("doc_id", "page_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the kept text."""
    return substring_dedup.remove_duplicate_substrings(
        read(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose five-word shingles have a Jaccard similarity of at least 0.8 with an earlier line."""
    return line_dedup.remove_similar_lines(
        read(spark, data_dir), threshold=0.8, shingle_words=5
    )


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(
        sharding.measure(read(spark, data_dir)), shards=NUM_SHARDS
    )
    null_grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        null_grown_shard,
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = sentence_pieces.PieceModel(frames.read_vocabulary(PIECE_MODEL))
    summary_cols = {
        "n_tokens": (F.length("ids") / 4).cast("long"),
        "ids_sha256": F.sha2("ids", 256),
    }
    encoded = sentence_pieces.encode(read(spark, data_dir), model).withColumns(
        summary_cols
    )
    return (
        sentence_pieces.decode(encoded, model)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def load_public_vocabularies() -> dict[str, fertility.Vocabulary]:
    return {
        "pieces": fertility.Vocabulary.of_sentencepiece(
            frames.read_vocabulary(PIECE_MODEL)
        ),
        "bytes": fertility.Vocabulary.of_byte_level_bpe(
            frames.read_vocabulary(BYTE_VOCABULARY)
        ),
    }


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and whether its fertility under two tokenizers is typical of its language."""
    results = fertility.apply_rules(read(spark, data_dir), load_public_vocabularies())
    return results.drop("measures").withColumn(
        "out_of_band", F.array_join("out_of_band", ",")
    )


def held_out() -> Column:
    """Return a predicate for the one-third of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Negative labels are used only to estimate the class prior."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels").filter(
        ~held_out() & F.col("toxic").isin(0, 1)
    )
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    model = toxicity.train(
        docs.filter(~held_out()),
        labels.filter("toxic = 1"),
        prior=(n_toxic + 0.5) / (n_labelled + 5),
    )
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write byte-level token ids to compressed files, then read back each document's offset, length and checksum."""
    output_dir = ScratchDir(spark, "tokens").path()
    token_files.write(
        read(spark, data_dir),
        output_dir,
        frames.read_vocabulary(BYTE_VOCABULARY),
        end_id=0,
    )
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read(spark, output_dir).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    transformed = fill_in_middle.transform(
        read(spark, data_dir), seed=1, percent=90, spm_percent=20
    )
    digests = F.sha2("text", 256).alias("output_sha256"), F.sha2(
        fill_in_middle.restore(), 256
    ).alias("restored_sha256")
    return transformed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against ``benchmark``, and its rank if it is in the 5% sample."""
    docs = read(spark, data_dir)
    target = read(spark, data_dir, "benchmark")
    resampled = importance.resample(docs, target, percent=5, seed=42, min_words=20)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
