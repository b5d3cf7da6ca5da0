"""Detect secrets and multi-part credentials.

Strong patterns are always reported. Weak ones, such as a username, a short password or a hostname, are common in
harmless text, so they are reported only when a complementary part is nearby in the same scope: a paragraph or a config
`[section]`. Parts are linked with a range join on binned offsets. Each bin holds only a few parts, so the join stays
linear even for texts with many matches. Reporting shuffles only offsets, not text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.columns import (
    ROW_KEY_COLUMNS,
    bind,
    doc_id,
    to_keyed_rows,
    row_key_columns,
    sanitized_text,
)
from payvigil.sources.scratch import materialize

# A named secret links to an identifier or an endpoint. A bare secret merely looks random, so it needs an identifier.
NAMED_SECRET = "named"
BARE_SECRET = "bare"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"


class SecretDetector(NamedTuple):
    """A detection rule that matches the `value` regex after the `lead` prefix regex.

    The span covers only the value, which must be at least `min_length` characters long.
    """

    kind: str
    role: str
    lead: str
    value: str
    min_length: int = 1
    strong: bool = False


def _assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MIXED_BASE64_PATTERN = rf"(?={_BASE64_CHAR_PATTERN}{{30}})(?={_BASE64_CHAR_PATTERN}*[0-9])(?={_BASE64_CHAR_PATTERN}*[A-Z])(?={_BASE64_CHAR_PATTERN}*[a-z]){_BASE64_CHAR_PATTERN}+=*"
_SETTING_VALUE_PATTERN = r"""[^\s"',;&]+"""

# These patterns follow "://" and never match past the next slash, so scanning stays linear for any match length.
_USERNAME_PATTERN = r"[^\s:/@]++"
_USER_INFO_PATTERN = r"[^\s/@]++"

# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    SecretDetector(
        "assign",
        NAMED_SECRET,
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        "[A-Za-z0-9+/_.=-]+",
        12,
        True,
    ),
    SecretDetector("access", IDENTIFIER, "", "AKIA[A-Z0-9]{14,}", strong=True),
    SecretDetector("hex", BARE_SECRET, "", "[0-9a-f]{16,}", strong=True),
    SecretDetector(
        "password",
        NAMED_SECRET,
        _assignment_pattern("pass(?:word|wd)?|pwd|secret|token|[a-z]_?key"),
        _SETTING_VALUE_PATTERN,
        4,
    ),
    SecretDetector(
        "password",
        NAMED_SECRET,
        f"://{_USERNAME_PATTERN}:",
        f"{_USER_INFO_PATTERN}(?=@)",
    ),
    SecretDetector(
        "opaque", BARE_SECRET, f"(?<!{_BASE64_CHAR_PATTERN})", _MIXED_BASE64_PATTERN
    ),
    SecretDetector(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            r"user(?:name)?|login|\buid|(?:user|client|account|key)_?id"
        ),
        _SETTING_VALUE_PATTERN,
    ),
    SecretDetector(
        "user", IDENTIFIER, "://", f"{_USERNAME_PATTERN}(?=:{_USER_INFO_PATTERN}@)"
    ),
    SecretDetector(
        "endpoint", ENDPOINT, f"://(?:{_USER_INFO_PATTERN}@)?", r"[\w.-]*\w(?::\d+)?"
    ),
    SecretDetector(
        "endpoint",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint"),
        r"[\w.-]++(?::\d+)?(?!://)",
    ),
    SecretDetector(
        "", SCOPE_END, "", r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
    ),
)

STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)
DEFAULT_MAX_LINK_DISTANCE = 200


def find_secrets(
    docs: DataFrame, max_link_distance: int = DEFAULT_MAX_LINK_DISTANCE
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for each row.

    Each span has `kind`, `start`, `end` and a flag for whether it is `linked` to another part. Offsets are zero-based
    code point positions with an exclusive end. Spans are sorted by start, then by `DETECTORS` order; spans from the
    same detector never overlap. A span covers only the value; its prefix, such as `token=`, begins at `match_start`.
    Parts are linked if they are at most `max_link_distance` characters apart. The list is empty for texts that are
    null, empty or free of secrets.
    """
    span = F.struct("start", "detector", "end", "kind", "linked", "match_start")
    spans_by_doc = (
        _find_reportable_parts(docs, max_link_distance)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    fields = ("kind", "start", "end", "linked", "match_start")
    spans = F.transform(
        "spans", lambda x: F.struct(*(x[name].alias(name) for name in fields))
    )
    joined = docs.select(doc_id(), *row_key_columns()).join(
        spans_by_doc, ROW_KEY_COLUMNS, "left"
    )
    return joined.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    max_link_distance: int = DEFAULT_MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each span of `text` reported by `find_secrets` with `mask`, preserving all rows and columns.

    Adjacent or overlapping spans are merged into one mask. Texts without spans, including nulls, are unchanged.
    """
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = _find_reportable_parts(docs, max_link_distance).withColumn(
        "covered_to", prev_max_end
    )
    starts_new_mask = F.coalesce(F.col("start") > F.col("covered_to"), F.lit(True))
    gap = F.struct(
        F.coalesce("covered_to", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    gaps = parts.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(starts_new_mask, gap))).alias("gaps"),
        F.max("end").alias("tail"),
    )

    # Each substring call scans the text from the start, so read the gaps from a character array instead.
    def apply_mask(chars: Column) -> Column:
        def extract_segment(segment: Column) -> Column:
            segment_chars = F.transform(
                F.sequence(segment["start"], segment["end"] - 1), lambda i: chars[i]
            )
            return F.when(
                segment["start"] < segment["end"], F.array_join(segment_chars, "")
            ).otherwise("")

        tail = F.struct(
            F.col("tail").alias("start"), F.size(chars).cast("long").alias("end")
        )
        return F.array_join(
            F.transform(F.array_append("gaps", tail), extract_segment), mask
        )

    text = F.col("row.text")
    redacted = F.when(F.col("gaps").isNull(), text).otherwise(
        bind(F.split(F.make_valid_utf8(text), ""), apply_mask)
    )
    joined = to_keyed_rows(docs).join(gaps, ROW_KEY_COLUMNS, "left")
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _extract_matches(text: Column, detector_idx: int) -> Column:
    """Return a detector's matches, each with its length, value length and end offset from the previous match's end."""
    pattern = f"{DETECTORS[detector_idx].lead}({DETECTORS[detector_idx].value})"
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), 1).alias("value"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector_idx).alias("detector"),
            index.alias("index"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            F.length(segment["value"]).alias("length"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        to_match_struct,
    )
    return F.when(text.rlike(pattern), matches).otherwise(F.array())


def _find_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return candidate parts with `start`, `end` and `scope`, excluding weak matches contained in a strong match."""
    text = F.col("text")
    primary_flags = [
        detector.strong or detector.role in (NAMED_SECRET, BARE_SECRET)
        for detector in DETECTORS
    ]
    secrets = F.concat(
        *(
            _extract_matches(text, i)
            for i, is_primary in enumerate(primary_flags)
            if is_primary
        )
    )
    companions = [
        _extract_matches(text, i)
        for i, is_primary in enumerate(primary_flags)
        if not is_primary
    ]
    matches = bind(
        secrets, lambda hits: F.when(F.size(hits) > 0, F.concat(hits, *companions))
    )
    candidates = (
        docs.select(*row_key_columns(), sanitized_text().alias("text"))
        .select(*ROW_KEY_COLUMNS, F.inline(matches))
        .distinct()
    )

    def detector_field(name: str) -> Column:
        return F.lit([getattr(detector, name) for detector in DETECTORS])[
            F.col("detector")
        ]

    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "detector")
    return (
        candidates.withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*ROW_KEY_COLUMNS, "detector").orderBy("index")
            ),
        )
        .filter(F.col("length") >= detector_field("min_length"))
        .withColumns(
            {name: detector_field(name) for name in ("kind", "role", "strong")}
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "match_start": F.col("end") - F.col("match_length"),
            }
        )
        .withColumn("scope", F.count_if(F.col("role") == SCOPE_END).over(doc_window))
        .withColumn(
            "strong_to",
            F.max(F.when(F.col("strong"), F.col("end")).otherwise(0)).over(doc_window),
        )
        .filter(
            (F.col("role") != SCOPE_END)
            & (F.col("strong") | (F.col("end") > F.col("strong_to")))
        )
        .select(
            *ROW_KEY_COLUMNS,
            "scope",
            "detector",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "match_start",
        )
    )


def _find_linked_parts(parts: DataFrame, max_link_distance: int) -> DataFrame:
    """Return the row key, `detector` and `start` of each linked part.

    A part is linked if a complementary part lies within `max_link_distance` characters in the same scope.
    """

    def bin_by_offset(roles: tuple[str, ...], margin: int, alias: str) -> DataFrame:
        bin_bounds = (
            F.floor(offset / max(max_link_distance, 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        part = F.struct("detector", "role", "start", "end").alias(alias)
        filtered = parts.filter(F.col("role").isin(*roles))
        return filtered.select(
            *ROW_KEY_COLUMNS,
            "scope",
            F.explode(F.sequence(*bin_bounds)).alias("bin"),
            part,
        )

    secret = F.col("secret")
    companion = F.col("companion")
    candidate_pairs = bin_by_offset(
        (NAMED_SECRET, BARE_SECRET), max_link_distance, "secret"
    ).join(
        bin_by_offset((IDENTIFIER, ENDPOINT), 0, "companion"),
        [*ROW_KEY_COLUMNS, "scope", "bin"],
    )
    gap = F.greatest(
        secret["start"] - companion["end"], companion["start"] - secret["end"]
    )
    links = candidate_pairs.filter(
        gap.between(0, max_link_distance)
        & ((secret["role"] == NAMED_SECRET) | (companion["role"] == IDENTIFIER))
    )
    linked_parts = links.select(*ROW_KEY_COLUMNS, F.inline(F.array(secret, companion)))
    return linked_parts.select(*ROW_KEY_COLUMNS, "detector", "start").distinct()


def _find_reportable_parts(docs: DataFrame, max_link_distance: int) -> DataFrame:
    parts = materialize(_find_candidate_parts(docs))
    linked_parts = _find_linked_parts(parts, max_link_distance).withColumn(
        "linked", F.lit(True)
    )
    flagged = parts.join(
        linked_parts, [*ROW_KEY_COLUMNS, "detector", "start"], "left"
    ).fillna(False, ["linked"])
    return flagged.filter("strong OR linked")
