"""Queries that take ``(spark, sf_dir)`` and run each corpus operator on a data directory's full ``documents`` table.

Large outputs, such as texts and token ids, are reported as digests. The ``.sql`` files in ``sql/`` contain
equivalent DuckDB queries for validation.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.llm.byte_bpe import encode_documents
from cloakfeed.llm.corpus import read_documents, read_labels, text_or_empty
from cloakfeed.llm.exact_dedup import mark_exact_duplicates
from cloakfeed.llm.near_dedup import cluster_near_duplicates
from cloakfeed.llm.packing import pack_documents
from cloakfeed.llm.quality import evaluate_quality
from cloakfeed.llm.secret_scan import SECRET_RULES, scan_secrets
from cloakfeed.llm.sharding import assign_shards
from cloakfeed.llm.substring_dedup import remove_repeated_substrings
from cloakfeed.llm.token_counts import count_tokens
from cloakfeed.llm.toxicity import SeverityModel, score_severity, train_severity_model
from cloakfeed.llm.vocabularies import resolve_tokenizer_path
from cloakfeed.sources.tables import repartition_if_small

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def check_sql(name: str) -> str:
    """Load the DuckDB reference SQL that returns the same rows as the query ``name``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing 100-byte substrings that occur earlier in the corpus."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    docs = repartition_if_small(read_documents(spark, sf_dir))
    return encode_documents(
        docs, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dart_minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(repartition_if_small(read_documents(spark, sf_dir)))


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity severity, from 0 (clean) through mild and moderate to 3 (severe)."""
    docs = repartition_if_small(read_documents(spark, sf_dir))
    scored = score_severity(docs, build_severity_model(docs, sf_dir))
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization and mark the one to keep."""
    marked = mark_exact_duplicates(read_documents(spark, sf_dir))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.col("content_digest").alias("text_sha256"),
    )


def hilbert_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(
        repartition_if_small(read_documents(spark, sf_dir))
    ).drop("ids")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    with_counts = count_tokens(
        repartition_if_small(read_documents(spark, sf_dir)),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    over_limit = F.col("n_tokens") > SEQUENCE_TOKENS
    return with_counts.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(repartition_if_small(read_documents(spark, sf_dir)))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "compression_ratio"
    )


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret findings as ``kind:start:end``, plus a ``live`` span per live credential value."""

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def make_span(start: Column, rule: Column, kind: Column, end: Column) -> Column:
        return F.struct(
            start.alias("start"),
            rule.alias("rule"),
            kind.alias("kind"),
            end.alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def get_value_spans(verdict: str) -> Column:
        rule = F.lit(len(SECRET_RULES))
        kind = F.lit(verdict)
        spans = F.transform(
            filter_secrets("verdict", verdict),
            lambda secret: make_span(secret.value_start, rule, kind, secret.end),
        )
        return F.array_distinct(spans)

    base_spans = F.transform(
        filter_secrets("base", True),
        lambda secret: make_span(secret.start, secret.rule, secret.kind, secret.end),
    )
    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", rule.kind))
            .cast("long")
            .alias(f"n_{rule.kind}")
            for rule in SECRET_RULES
            if rule.base
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.sort_array(F.concat(base_spans, get_value_spans("live")))).alias(
            "spans"
        ),
        *(
            F.size(get_value_spans(verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts."""
    with_sizes = read_documents(spark, sf_dir).select(
        "doc_id",
        (_text_bytes() + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    return assign_shards(with_sizes, F.col("digest"), F.col("size"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_severity_model(docs: DataFrame, sf_dir: str) -> SeverityModel:
    """Train a four-grade severity model on ``docs`` using the binary toxicity labels in ``sf_dir``."""
    return train_severity_model(
        docs, read_labels(docs.sparkSession, sf_dir), grade="toxic", top_grade_tiers=3
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    position_cols = ["doc_tokens", "sequence_id", "offset", "hilbert_key"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *position_cols,
        "ids",
    )


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")
