"""Secret detection rules and span matching, implemented with Spark's built-in string functions."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has fewer than
    ``min_length`` code points. ``keyword`` is a substring of every match, used as a prefilter to skip the regex on
    most texts.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A digest of the rule's fields, so that any edit causes blobs to be rescanned with this rule."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Rules for keys and tokens with published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\sA-Za-z0-9+/=]*(-----END [A-Z ]*-----)?",
        "PRIVATE KEY",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ".eyJ"),
    SecretRule("url_password", r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)", "://"),
    SecretRule("bearer", "Bearer [A-Za-z0-9._~+/-]{20,}=*", "Bearer "),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_spans(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``blob``, ``rule`` (its version), ``start`` and ``end`` for each match.

    Offsets are zero-based code points, with ``end`` exclusive. ``blobs`` has ``blob``, ``text`` and ``wanted``, an
    array with one flag per rule indicating whether to apply it. Each pattern splits the text into gaps and matches,
    and offsets are the cumulative sum of their lengths. Only the lengths are shuffled, not the text.
    """
    matches_by_rule = (
        F.struct(
            F.lit(rule.version).alias("rule"),
            F.when(F.col("wanted")[index], _find_matches(rule)).alias("matches"),
        )
        for index, rule in enumerate(rules)
    )
    matches = (
        blobs.select("blob", F.inline(F.array(*matches_by_rule)))
        .select("blob", "rule", F.posexplode("matches").alias("place", "match"))
        .select("blob", "rule", "place", "match.*")
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("blob", "rule").orderBy("place")
    )
    spans_df = matches.withColumn("end", end_offset).filter("is_long")
    return spans_df.select(
        "blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end"
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return the preceding ``gap``, the ``size`` and the ``is_long`` minimum-length flag of each match in ``text``."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("part"),
    )

    def measure_segment(segment: Column) -> Column:
        # The trailing gap has no match, so its is_long is null and it is filtered out later.
        is_long = (F.length(segment["part"]) >= rule.min_length).alias("is_long")
        return F.struct(
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["whole"]).alias("size"),
            is_long,
        )

    return F.when(
        text.contains(rule.keyword) & text.rlike(rule.pattern),
        F.transform(segments, measure_segment),
    )
