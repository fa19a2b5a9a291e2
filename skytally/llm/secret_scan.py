"""Detect credentials in text and classify them as likely live or not based on ownership.

A key copied from a tutorial appears under many unrelated owners, whereas a leaked key is confined to one
owner, even if it appears in many of their repositories. Each candidate is therefore hashed, and distinct
repositories and owners are counted per hash across the corpus. Raw secret values never leave the scan.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from skytally.llm.documents import document_key, pack_rows, unpack_rows
from skytally.llm.spans import merge_spans, split_around_spans
from skytally.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting candidate secrets.

    For each leftmost, non-overlapping match of ``pattern``, capture group ``group`` is a candidate if it has
    at least ``min_length`` characters. The group must end where the match ends. A ``tentative`` rule is too
    broad to trust on its own, so its candidates are reported only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


# Password and token assignments, access key IDs, long hex strings, and any long opaque token.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("opaque", r"[\w-]{24,}", tentative=True),
)

_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|your|xxxx"
_MIN_DISTINCT_CHARACTERS = 8


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 3,
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Return one row per secret occurrence, with repository and owner counts for its value.

    The columns are ``doc``, ``doc_id``, ``kind``, ``start`` and ``end`` (code point offsets, end exclusive),
    ``match_start`` (start of the full regex match, such as the variable name in an assignment),
    ``tentative``, ``secret_hash``, ``n_repositories``, ``n_owners`` and ``verdict``:

    - ``example``: the value appears under at least ``min_example_owners`` owners;
    - ``live``: it has fewer owners and looks random (letters and digits, varied characters, no placeholder word);
    - ``weak``: it has fewer owners but does not look random.

    Null and empty texts produce no rows. Null owners count as a single owner, and null repositories count
    as a single repository per owner. Rows with the same ID and text are deduplicated.
    """
    candidates = materialize(
        _extract_candidates(docs, repository, owner, rules), "secret-candidates"
    )
    ownership = (
        candidates.groupBy("secret_hash", "owner")
        .agg(count_distinct(struct("repository")).alias("n_repositories"))
        .groupBy("secret_hash")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(col("random"), "live")
        .otherwise("weak")
    )
    # Materializing the counts makes this a plain join, so Spark can split partitions skewed by a very common value.
    return (
        candidates.join(materialize(ownership, "secret-ownership"), "secret_hash")
        .withColumn("verdict", verdict)
        .filter(~col("tentative") | (col("verdict") == "live"))
        .select(
            "doc",
            "doc.doc_id",
            "kind",
            "start",
            "end",
            "match_start",
            "tentative",
            *ownership.columns,
            "verdict",
        )
        .distinct()
    )


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets``, as returned by :func:`find_secrets`, with ``mask``. Overlapping secrets share one mask.

    Updates ``n_chars`` if the column exists. Rows without secrets, including null texts, are unchanged.
    """
    spans = secrets.groupBy("doc").agg(
        merge_spans(collect_list(struct("start", "end"))).alias("spans")
    )
    updates = {"text": array_join(split_around_spans(col("row.text"), "spans"), mask)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(updates["text"]).cast(
            docs.schema["n_chars"].dataType
        )
    is_clean = col("spans").isNull()
    columns = {
        name: when(is_clean, col("row")[name]).otherwise(updated)
        for name, updated in updates.items()
    }
    return unpack_rows(pack_rows(docs).join(spans, "doc", "left"), **columns)


def _extract_candidates(
    docs: DataFrame, repository: Column, owner: Column, rules: tuple[SecretRule, ...]
) -> DataFrame:
    """Extract candidate secrets, computing their offsets from a running sum of match and gap lengths."""
    key_columns = ["doc", "repository", "owner"]
    matched = docs.select(
        document_key(),
        repository.alias("repository"),
        owner.alias("owner"),
        "text",
        *(
            regexp_extract_all("text", lit(rule.pattern), 0).alias(f"matches_{i}")
            for i, rule in enumerate(rules)
        ),
    )
    match_details = concat(
        *(_describe_matches(col(f"matches_{i}"), rule) for i, rule in enumerate(rules))
    )
    cumulative_window = Window.partitionBy(*key_columns, "kind").orderBy("number")
    return (
        matched.select(*key_columns, inline(match_details))
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            *key_columns,
            "kind",
            "start",
            "end",
            "match_start",
            "tentative",
            "random",
            "secret_hash",
        )
    )


def _describe_matches(matches: Column, rule: SecretRule) -> Column:
    def describe_match(pair: Column, index: Column) -> Column:
        value = (
            regexp_extract(pair.match, rule.pattern, rule.group)
            if rule.group
            else pair.match
        )
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.tentative).alias("tentative"),
            index.alias("number"),
            (length(pair.gap) + length(pair.match)).alias("advance"),
            length(pair.match).alias("match_length"),
            length(value).alias("length"),
            (length(value) >= rule.min_length).alias("long_enough"),
            _looks_random(value).alias("random"),
            sha2(value, 256).alias("secret_hash"),
        )

    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    pairs = arrays_zip(gaps.alias("gap"), matches.alias("match"))
    return when(size(matches) > 0, transform(pairs, describe_match)).otherwise(array())


def _looks_random(value: Column) -> Column:
    has_varied_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_varied_chars
    )
