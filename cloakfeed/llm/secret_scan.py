"""Detect credentials in text and classify them by owner count, using only built-in Spark functions.

A key that appears under many owners was copied from documentation or a template. A random-looking key
with a single owner is probably real.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakfeed.functions.columns import array_or_empty, bind_once
from cloakfeed.llm.corpus import document_key, unique_column_names, text_or_empty
from cloakfeed.operators.skew import salted_join
from cloakfeed.session import materialize


class SecretRule(NamedTuple):
    """A detection rule. A match of ``pattern`` is a candidate if its value matches the ``accepts`` regex.

    The value is capture group ``value_group``, which must end where the match ends. Candidates from a
    ``base`` rule are always reported; those from the looser rules are reported only if classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    accepts: str = "."
    base: bool = True


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        ".{8}",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule(
        "opaque",
        r"[A-Za-z0-9_-]{24,}",
        accepts=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){3}",
        base=False,
    ),
    SecretRule("url", r"://[\w.%-]++:([\w.%+=!$-]{8,}+)(?=@)", 1, base=False),
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|your|xxxx|123456"
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a value as an example.

    Repositories are counted per owner. All null owners count as a single owner, and the same applies to
    null repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5

    def place(self) -> Column:
        """Return a struct identifying a document, its owner and its repository."""
        owner = F.col(self.owner).alias("owner")
        repository = F.col(self.repository).alias("repository")
        return F.struct(document_key().alias("key"), "doc_id", owner, repository)


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding, with the SHA-256 of its value but never the value itself.

    ``start``, ``value_start`` and ``end`` are code point offsets; ``value_byte_start`` and ``byte_end`` are
    UTF-8 byte offsets. End offsets are exclusive. ``owners`` and ``repositories`` are distinct counts for
    the value across all of ``docs``. The ``verdict`` is ``example`` for a widely copied value, ``live`` for
    a random-looking value with few owners, and ``unclear`` otherwise. Duplicate rows share a ``place``, so
    their findings are reported once.
    """
    candidates = materialize(_find_candidates(docs, ownership.place()))
    ownership_counts = (
        candidates.select("value_sha256", "place.owner", "place.repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    has_many_owners = F.col("owners") >= ownership.example_owners
    verdict = (
        F.when(
            has_many_owners & (F.col("repositories") >= ownership.example_repositories),
            "example",
        )
        .when(~has_many_owners & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    classified = salted_join(
        candidates, ownership_counts, "value_sha256", ["place"]
    ).withColumn("verdict", verdict)
    return classified.filter(F.col("base") | (F.col("verdict") == "live")).drop(
        "looks_random"
    )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add ``secrets``, an array of each row's findings sorted by start and then rule, or empty if there are none."""
    place_col, findings_col = unique_column_names(docs, "place", "found")
    finding = F.struct(
        "start",
        "rule",
        "kind",
        "base",
        "value_start",
        "end",
        "verdict",
        "owners",
        "repositories",
    )
    findings = (
        find_secrets(docs, ownership)
        .groupBy("place")
        .agg(F.sort_array(F.collect_list(finding)))
    )
    joined = docs.withColumn(place_col, ownership.place()).join(
        findings.toDF(place_col, findings_col), place_col, "left"
    )
    return joined.withColumn("secrets", array_or_empty(F.col(findings_col))).drop(
        place_col, findings_col
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each detected value with ``marker``, unless it is a widely copied example.

    Overlapping values are replaced by a single marker. No rows are dropped, and texts with nothing to
    redact, including nulls, are unchanged.
    """
    preceding = (
        Window.partitionBy("place")
        .orderBy("value_byte_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.col("cleared").alias("start"),
        (F.col("value_byte_start") - F.col("cleared")).alias("length"),
    )
    redactions = (
        find_secrets(docs, ownership)
        .filter(F.col("verdict") != "example")
        .withColumn("cleared", F.coalesce(F.max("byte_end").over(preceding), F.lit(0)))
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.when(gap["length"] >= 0, gap))),
            F.max("byte_end"),
        )
    )
    place_col, gaps_col, tail_col = unique_column_names(docs, "place", "gaps", "tail")

    def redact(content: Column) -> Column:
        segments = F.transform(
            gaps_col, lambda gap: F.substr(content, gap["start"] + 1, gap["length"])
        )
        return F.array_join(
            F.array_append(segments, F.substr(content, F.col(tail_col) + 1)).cast(
                "array<string>"
            ),
            marker,
        )

    text = F.when(
        F.col(tail_col).isNotNull(), bind_once(F.col("text").cast("binary"), redact)
    ).otherwise(F.col("text"))
    joined = docs.withColumn(place_col, ownership.place()).join(
        redactions.toDF(place_col, gaps_col, tail_col), place_col, "left"
    )
    return joined.withColumn("text", text).drop(place_col, gaps_col, tail_col)


def _find_candidates(docs: DataFrame, place: Column) -> DataFrame:
    """Find candidate secrets. Spark's regex extraction returns no offsets, so they are summed from match and gap lengths."""
    all_matches = F.concat(
        *(
            _find_rule_matches(text_or_empty(), index, rule)
            for index, rule in enumerate(SECRET_RULES)
        )
    )
    matches = (
        docs.select(place.alias("place"), F.inline(all_matches))
        .repartition("place")
        .distinct()
    )
    window = Window.partitionBy("place", "rule").orderBy("number")
    with_offsets = matches.withColumns(
        {"end": F.sum("step").over(window), "byte_end": F.sum("byte_step").over(window)}
    )
    return with_offsets.filter("accepted").select(
        "place",
        "rule",
        "kind",
        "base",
        (F.col("end") - F.col("length")).alias("start"),
        (F.col("end") - F.length("value")).alias("value_start"),
        "end",
        (F.col("byte_end") - F.octet_length("value")).alias("value_byte_start"),
        "byte_end",
        F.sha2("value", 256).alias("value_sha256"),
        _looks_random(F.col("value")).alias("looks_random"),
    )


def _find_rule_matches(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return a rule's leftmost non-overlapping matches, each with its end offset relative to the previous match's end."""

    def build_match_struct(entry: Column, match_index: Column) -> Column:
        gap = entry["gap"]
        match = entry["match"]
        value = entry["value"]
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.base).alias("base"),
            match_index.alias("number"),
            value.alias("value"),
            value.rlike(rule.accepts).alias("accepted"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("step"),
            (F.octet_length(gap) + F.octet_length(match)).alias("byte_step"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.value_group)
        entries = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        # Most texts have no match, so skip the extra regex scans for them.
        return array_or_empty(
            F.when(F.size(matches) > 0, F.transform(entries, build_match_struct))
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_match_array
    )


def _looks_random(value: Column) -> Column:
    """Check that a value has letters and digits or a vendor prefix, enough distinct characters, and no placeholder text."""
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    has_key_format = (
        value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    ) | value.startswith("AKIA")
    return (
        has_enough_distinct_chars & has_key_format & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
