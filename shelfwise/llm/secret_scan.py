"""Detect credentials and distinguish live ones from examples by their prevalence across owners.

A real credential appears only under the owner who leaked it, while a key from documentation is
widely copied. Candidates are therefore hashed, and distinct owners and repositories are counted per
hash across the corpus. Only the few documents with a candidate are shuffled, and no Python UDFs run.
"""

import codecs
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    column,
    let,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
)
from shelfwise.operators.combine import look_up
from shelfwise.sources.scratch import Scratch

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. The secret is capture ``group`` of the pattern and must end the match.

    Secrets shorter than ``min_length`` are dropped. A slow pattern can set ``cue``, a cheap
    prefilter regex that must match any text containing such a secret.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    cue: str | None = None

    def may_be_in(self, text: Column) -> Column:
        has_match = text.rlike(self.pattern)
        return text.rlike(self.cue) & has_match if self.cue else has_match


BASIC_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        cue=r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of other common credentials.
KINDS = (
    *BASIC_KINDS,
    SecretKind(
        "prefixed",
        r"(gh[opsur]_|glpat-|sk_live_|xox[abprs]-)[\w-]{20,}",
        cue=r"[_-][\w-]{20}",
    ),
    SecretKind("bearer", r"Bearer ([\w+/.=-]{20,})", group=1),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretKind("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    SecretKind(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)(?=-----END)",
        group=1,
    ),
)

# Common placeholder values used in place of a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)change_?me|dummy|example|placeholder|redacted|sample|xxxx|your[_-]"
)


@dataclass(frozen=True)
class PrevalenceThresholds:
    """Minimum owner and repository counts for classifying a candidate as a copied example."""

    owners: int = 5
    repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = KINDS,
    thresholds: PrevalenceThresholds = PrevalenceThresholds(),
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
) -> DataFrame:
    """Add ``findings``: each kind's leftmost non-overlapping matches, sorted by start, then kind.

    A finding has the ``start`` and exclusive ``end`` of its match and the ``secret_start``, all as
    zero-based code point offsets; its ``kind``; the SHA-256 ``fingerprint`` of the secret; the
    number of ``owners`` and ``repositories`` it appears in; and a ``verdict``: ``example`` if it
    meets both thresholds, else ``placeholder`` if it does not look random, else ``live``.

    A text without findings gets an empty array. All null owners count as one owner, and all null
    repositories of an owner as one repository. Duplicate rows do not affect either count.
    """
    df = nest_input_columns(
        docs,
        text=text_or_empty(text_col),
        owner=column(owner_col),
        repository=column(repository_col),
    )
    has_match = reduce(operator.or_, (kind.may_be_in(F.col("text")) for kind in kinds))

    scratch = Scratch(docs.sparkSession)
    matched_docs = scratch.keep(
        df.filter(has_match).withColumn("digest", F.sha2("text", 256))
    )
    candidates = scratch.keep(
        _find_candidates(matched_docs.select("digest", "text").distinct(), kinds)
    )

    is_example = (F.col("owners") >= thresholds.owners) & (
        F.col("repositories") >= thresholds.repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_random"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    finding = F.struct(
        *(
            "start",
            "end",
            "secret_start",
            "kind",
            "fingerprint",
            "owners",
            "repositories",
        ),
        verdict.alias("verdict"),
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "turn", finding.alias("finding")))
    )
    findings = (
        look_up(
            candidates,
            _count_owners_and_repositories(matched_docs, candidates),
            ["fingerprint"],
            "inner",
        )
        .groupBy("digest")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    scanned = look_up(matched_docs, findings, ["digest"]).unionByName(
        df.filter(~has_match), allowMissingColumns=True
    )
    return restore_input_columns(
        scanned.withColumn("findings", F.coalesce("findings", F.array())), "findings"
    )


def redacted(text: Column, findings: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each live secret with ``marker``, merging overlapping secrets. Null text stays null."""
    live_findings = F.filter(findings, lambda finding: finding["verdict"] == LIVE)
    # With starts and ends sorted independently, any text to keep lies between an end and the next start.
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(live_findings["end"]), 0),
        F.array_append(F.sort_array(live_findings["secret_start"]), F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )

    # Taking a substring scans from the start of the string. Fixed-width UTF-32 allows random access.
    def redact(utf32_bytes: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            segment_bytes = F.substr(
                utf32_bytes, 4 * gap["start"] + 1, 4 * gap["length"]
            )
            return F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), segment_bytes), "UTF-32"
            )

        segments = F.transform(
            F.filter(gaps, lambda gap: gap["length"] >= 0), extract_segment
        )
        return F.array_join(segments, marker)

    return F.when(
        F.size(live_findings) > 0, let(F.encode(text, "UTF-32"), redact)
    ).otherwise(text)


def _find_candidates(texts: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Return one row per match, with offsets from the cumulative length of matches and gaps."""

    def extract_matches(kind_index: int, kind: SecretKind) -> Column:
        matches = F.arrays_zip(
            F.transform(F.split("text", kind.pattern), lambda gap: F.length(gap)).alias(
                "gap"
            ),
            F.regexp_extract_all("text", F.lit(kind.pattern), 0).alias("match"),
            F.regexp_extract_all("text", F.lit(kind.pattern), kind.group).alias(
                "secret"
            ),
        )
        return F.struct(
            F.lit(kind_index).alias("turn"),
            F.lit(kind.name).alias("kind"),
            F.lit(kind.min_length).alias("min_length"),
            matches.alias("found"),
        )

    running_window = Window.partitionBy("digest", "turn").orderBy("number")
    end, secret = F.col("end"), F.col("hit.secret")
    has_varied_chars = F.size(F.array_distinct(F.split(secret, ""))) >= 4
    return (
        texts.select(
            "digest",
            F.inline(F.array(*(extract_matches(*pair) for pair in enumerate(kinds)))),
        )
        .select("*", F.posexplode("found").alias("number", "hit"))
        .withColumn(
            "end",
            F.sum(F.col("hit.gap") + F.length("hit.match"))
            .over(running_window)
            .cast("int"),
        )
        .filter(F.length(secret) >= F.col("min_length"))
        .select(
            "digest",
            "turn",
            "kind",
            (end - F.length("hit.match")).alias("start"),
            end,
            (end - F.length(secret)).alias("secret_start"),
            F.sha2(secret, 256).alias("fingerprint"),
            (has_varied_chars & ~secret.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )
    )


def _count_owners_and_repositories(
    matched_docs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count distinct owners and repositories per fingerprint, with partial aggregation at each step."""
    doc_owners = matched_docs.select("digest", "owner", "repository")
    return (
        look_up(
            doc_owners,
            candidates.select("digest", "fingerprint").distinct(),
            ["digest"],
            "inner",
        )
        .select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
