"""Detect credentials in text using only built-in Spark functions.

A credential has components in up to three *roles*: identifier, secret and endpoint. Strong matches are
reported on their own. Weak matches, such as a user name, a short password or a URL, are common, so they
are reported only if a match with another role is nearby in the same *scope* and one of the two is a secret.
Blank lines and section headers such as ``[production]`` end a scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)

from tillwise.llm import corpus
from tillwise.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule whose leftmost, non-overlapping matches are found independently of other patterns.

    Attributes:
        strong: SQL predicate on the matched text ``found``; if true, the match is reported on its own.
        weak: SQL predicate for the remaining matches; if true, the match is a candidate of kind ``weak_<kind>``.
    """

    kind: str
    role: str | None
    regex: str
    strong: str = "false"
    weak: str = "true"


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_LENGTH_EXPR = r"""length(regexp_replace(found, '^[^:=]*[:=] *["\']?', ''))"""
_URL_SCHEMES = "https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb(?:\\+srv)?|rediss?|amqps?|smtps?|ldaps?"

# Default detection patterns. Findings with the same start offset are listed in this order.
PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=f"{_VALUE_LENGTH_EXPR} >= 12",
        weak=f"{_VALUE_LENGTH_EXPR} >= 4",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong="true"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", strong="true"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?s?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9@_.-]{{3,}}",
    ),
    CredentialPattern(
        "blob",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        weak="found RLIKE '[0-9]' AND found RLIKE '[a-z]' AND found RLIKE '[A-Z]'",
    ),
    CredentialPattern("url", ENDPOINT, rf"""(?:{_URL_SCHEMES})://[^\s"'<>]+"""),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[A-Za-z0-9.-]{{3,}}+(?::[0-9]+)?(?!://)",
    ),
)
_SCOPE_END = CredentialPattern(
    "scope_end", None, r"\n[\t\r ]*+(?:\[[\w .-]++\][\t\r ]*+)?(?=\n)"
)


def _select_by_pattern(values: Sequence[Column]) -> Column:
    return coalesce(
        *[when(col("pattern") == i, value) for i, value in enumerate(values)]
    )


def find_candidates(
    docs_df: DataFrame, patterns: Sequence[CredentialPattern] = PATTERNS
) -> DataFrame:
    """Return all candidates with ``kind``, ``role``, ``strong``, ``scope``, and ``start`` and ``end`` in code points.

    Spark's regex extraction returns the matches but not their positions, so offsets are computed as a
    running sum of match and gap lengths. No text is shuffled.
    """
    patterns = [*patterns, _SCOPE_END]
    matches = array(
        *[regexp_extract_all("text", lit(pattern.regex), 0) for pattern in patterns]
    )
    gaps = _select_by_pattern([split("text", pattern.regex) for pattern in patterns])
    matches_df = (
        docs_df.select("doc_id", "text", posexplode(matches).alias("pattern", "found"))
        .filter("size(found) > 0")
        .select(
            "doc_id",
            "pattern",
            posexplode(arrays_zip("found", gaps.alias("gap"))).alias("number", "pair"),
        )
        .select("doc_id", "pattern", "number", "pair.*")
        .filter("found IS NOT NULL")
        .withColumns(
            {
                "length": length("found"),
                "gap": length("gap"),
                "strong": _select_by_pattern(
                    [expr(pattern.strong) for pattern in patterns]
                ),
                "weak": _select_by_pattern(
                    [expr(pattern.weak) for pattern in patterns]
                ),
            }
        )
        .drop("found")
    )
    kind = lit([pattern.kind for pattern in patterns])[col("pattern")]
    role = lit([pattern.role for pattern in patterns])[col("pattern")]
    return (
        matches_df.repartition("doc_id")
        .withColumn(
            "end",
            expr(
                "sum(gap + length) OVER (PARTITION BY doc_id, pattern ORDER BY number)"
            ),
        )
        .withColumns({"start": expr("end - length"), "role": role})
        .withColumn(
            "scope",
            count_if(isnull("role")).over(
                Window.partitionBy("doc_id").orderBy("start")
            ),
        )
        .filter("role IS NOT NULL AND (strong OR weak)")
        .withColumn(
            "kind", when(col("strong"), kind).otherwise(concat(lit("weak_"), kind))
        )
        .select("doc_id", "pattern", "kind", "role", "strong", "scope", "start", "end")
    )


def link_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Pair each ``secret`` with every non-overlapping ``other`` candidate in its scope within ``reach`` code points.

    This is a range join on bins of width ``reach + 1``. Matches of one pattern never overlap, so each bin
    holds only a few of them regardless of text length.
    """
    bin_width = reach + 1

    def explode_bins(df: DataFrame, alias: str, bins_expr: str) -> DataFrame:
        struct_expr = f"struct(pattern, kind, role, start, end) AS {alias}"
        return df.selectExpr(
            "doc_id",
            "scope",
            f"explode(array_distinct(array({bins_expr}))) AS cell",
            struct_expr,
        )

    nearby_bins = f"(start - {reach}) DIV {bin_width}, start DIV {bin_width}, end DIV {bin_width}, (end + {reach}) DIV {bin_width}"
    secrets_df = explode_bins(
        candidates_df.filter(col("role") == SECRET), "secret", nearby_bins
    )
    others_df = explode_bins(
        candidates_df.filter(col("role") != SECRET),
        "other",
        f"start DIV {bin_width}, end DIV {bin_width}",
    )
    follows = f"other.start - secret.end BETWEEN 0 AND {reach} AND cell = other.start DIV {bin_width}"
    precedes = f"secret.start - other.end BETWEEN 0 AND {reach} AND cell = other.end DIV {bin_width}"
    return (
        secrets_df.join(others_df, ["doc_id", "scope", "cell"])
        .filter(f"{follows} OR {precedes}")
        .drop("cell")
    )


def find_credentials(
    docs_df: DataFrame,
    reach: int = 200,
    patterns: Sequence[CredentialPattern] = PATTERNS,
) -> DataFrame:
    """Return each document's ``findings``, sorted by start, with span, kind, role, ``strong`` and ``linked``.

    A null text is treated as empty and has no findings. Null ids are dropped and duplicate ids are deduplicated.
    """
    docs_df = corpus.select_texts(docs_df)
    candidates_df = materialize(find_candidates(docs_df, patterns), "credential-parts")
    linked_df = link_candidates(candidates_df, reach).selectExpr(
        "doc_id", "inline(array(secret, other))"
    )
    linked_df = linked_df.selectExpr(
        "doc_id", "pattern", "start", "true AS linked"
    ).distinct()
    finding_expr = (
        "struct(start, pattern, end, kind, role, strong, linked IS NOT NULL AS linked)"
    )
    findings_df = (
        candidates_df.join(linked_df, ["doc_id", "pattern", "start"], "left")
        .filter("strong OR linked")
        .groupBy("doc_id")
        .agg(expr(f"sort_array(collect_list({finding_expr})) AS findings"))
    )
    findings = transform(
        coalesce("findings", array()), lambda finding: finding.dropFields("pattern")
    )
    return (
        docs_df.select("doc_id")
        .join(findings_df, "doc_id", "left")
        .withColumn("findings", findings)
    )
