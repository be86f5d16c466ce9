"""Finding secrets, and linking the parts of credentials that mean little on their own.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. Strong
candidates are always reported. A weak one, such as a user name or a long random string, is
reported only if a part that complements it lies nearby in the same scope.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline_outer,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfproof.llm.corpus import (
    DOCUMENT_KEY,
    bind_once,
    select_key_and_text,
    find_matches,
)
from shelfproof.operators.joins import join_groups
from shelfproof.operators.reuse import materialize, ensure_min_partitions

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A kind of candidate: the leftmost non-overlapping matches of a Java regular expression.

    Attributes:
        role: the part of a credential that it would be.
        strong: whether it is reported without a partner.
        requires: a pattern that must be found in the match, or else the match is dropped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    requires: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        strong=True,
        requires=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        IDENTIFIER,
        r"(?i:user(?:_?name|_?id)?|login|client_?id|account_?(?:id|sid|name))"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    Detector(
        "passcode",
        SECRET,
        rf"""(?i:pwd|pass(?:word|wd|phrase)?){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        requires=r"^(?!/)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    Detector(
        "url",
        ENDPOINT,
        r"(?:https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|rediss?|amqps?)://[\w.:@%-]*\w",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]+\.[\w.:-]*\w",
    ),
)

# A scope ends at a blank line, before a `[section]` heading, and at a `---` separator.
_SCOPE_DELIMITER = Detector(
    "break", "break", r"\n(?:[\t\r\x20]*\n|\[[^\]\n]{1,80}\]|---)"
)


def find_credentials(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Scan whole texts for the parts of credentials.

    A weak identifier or endpoint needs a secret within `reach` characters in its scope, and a weak
    secret needs an identifier or an endpoint.

    Returns `doc_id`, `version` and `spans`: `kind`, `start` and `end` in code points (end
    exclusive), `role`, and `linked` (whether it has a partner), ordered by start and then as
    `detectors`. Null and empty texts have no spans. Rows with the same id and text give one row,
    also if the id is null. No documents give no rows.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates = materialize(
        _find_candidates(
            ensure_min_partitions(select_key_and_text(documents)),
            [*detectors, _SCOPE_DELIMITER],
        )
    )
    reported = _link_nearby_parts(
        candidates.filter(col("role") != _SCOPE_DELIMITER.role), reach
    ).filter(col("strong") | col("linked"))
    span = struct("kind", "start", "end", "role", "linked").alias("span")
    found = reported.select(
        *DOCUMENT_KEY, struct("start", "detector", span).alias("found")
    )
    return (
        found.unionByName(candidates.select(*DOCUMENT_KEY), allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("found")).span.alias("spans"))
    )


def _find_candidates(corpus: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Each valid match with its place and scope. Every document has a row, if only of nulls."""
    found = concat(
        *(_match_and_gap_lengths(number, d) for number, d in enumerate(detectors))
    )
    of_kind = Window.partitionBy(*DOCUMENT_KEY, "detector").orderBy("number")
    in_text = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    detector = when(col("valid"), col("detector"))
    properties = {
        name: get(lit([getattr(d, name) for d in detectors]), detector)
        for name in ("kind", "role", "strong")
    }
    return (
        corpus.select(*DOCUMENT_KEY, inline_outer(found))
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum(col("gap") + col("size")).over(of_kind))
        .withColumns(properties | {"start": col("end") - col("size")})
        .withColumn(
            "scope", count_if(col("role") == _SCOPE_DELIMITER.role).over(in_text)
        )
        .drop("number", "gap", "size", "valid")
    )


def _match_and_gap_lengths(number: int, detector: Detector) -> Column:
    """The size of each match and of the gap before it, since no function gives all positions."""

    def measured(found: Column, gaps: Column) -> Column:
        return transform(
            found,
            lambda match, i: struct(
                lit(number).alias("detector"),
                i.alias("number"),
                length(gaps[i]).alias("gap"),
                length(match).alias("size"),
                match.rlike(detector.requires).alias("valid"),
            ),
        )

    def with_gaps(found: Column) -> Column:
        gaps = when(size(found) > 0, split("text", detector.pattern))
        return bind_once(gaps, lambda gaps: measured(found, gaps))

    return bind_once(find_matches("text", detector.pattern), with_gaps)


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add `linked` by an interval join that never pairs the parts of a scope with one another.

    Scopes are cut into cells of `reach` characters, and the parts that touch a cell are reduced to
    their hull. The surroundings of a part are wider than a cell, so they meet such a hull only if
    they meet one of its parts.
    """

    def cells(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach)))

    low = col("start") - reach
    high = col("end") + reach
    cell = [*DOCUMENT_KEY, "scope", "cell", "of_secrets"]
    hulls = (
        parts.withColumn("cell", cells(col("start"), col("end")))
        .withColumn("of_secrets", col("role") == SECRET)
        .groupBy(*cell)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    asking = parts.withColumn("cell", cells(low, high)).withColumn(
        "of_secrets", col("role") != SECRET
    )
    meets = (col("first") <= high) & (col("last") >= low)
    return (
        join_groups(asking, hulls, cell, "left")
        .groupBy(*parts.columns)
        .agg((count_if(meets) > 0).alias("linked"))
    )
