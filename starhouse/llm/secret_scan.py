"""Secrets in text, told apart by who holds them.

A credential in a tutorial is copied from owner to owner; a live one stays with
the owner who leaked it. So candidates are found by pattern, and a corpus-wide
count of the repositories and owners that hold each of them decides which ones
look live. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.joins import skew_safe_join
from starhouse.session import staged


@dataclass(frozen=True)
class Kind:
    """Text that may be a secret: where it stands, which group of the match is the secret, and its least length."""

    name: str
    pattern: str
    keyword: str = ""
    group: int = 0
    least: int = 1


# Kinds that count wherever they stand, whoever else holds them.
GENERAL_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Kind("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
# Credentials whose issuers give them a form of their own. These count where they look live.
ISSUED_KINDS = (
    Kind("github", r"(?:gh[opsur]_|github_pat_)[A-Za-z0-9_]{36,}", "gh"),
    Kind("gitlab", r"glpat-[A-Za-z0-9_-]{20,}", "glpat-"),
    Kind("google", r"AIza[A-Za-z0-9_-]{35}", "AIza"),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", "eyJ"),
    Kind("login", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x00-\x20/:@]{1,200}:([^\x00-\x20/:@]+)@", "://", group=1, least=6),
    Kind("npm", r"npm_[A-Za-z0-9]{36}", "npm_"),
    Kind("privatekey", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}", "PRIVATE KEY"),
    Kind("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}", "SG."),
    Kind("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}", "xox"),
    Kind("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
)
KINDS = GENERAL_KINDS + ISSUED_KINDS
# Words and runs that people write where a real secret would stand.
PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|your_|redacted|(.)\1{5}|0123456|abcdef"
MAX_OWNERS = 2


def _matches(text: Column, kind: Kind) -> Column:
    """Each match with the characters between it and the one before: array of gap, length, secret.

    Matches too short for the kind stay in, because later ones are placed by them.
    """
    pattern = F.lit(kind.pattern)
    found = F.filter(
        F.arrays_zip(
            F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
            F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("secret")),
        lambda m: m["length"].isNotNull())
    return F.when(F.contains(text, F.lit(kind.keyword)), found) if kind.keyword else found


def _candidates(rows: DataFrame) -> DataFrame:
    """One row per candidate with its place in the text; ``rows`` has a column of matches per kind."""
    per_kind = F.array(*(F.struct(F.lit(i).alias("kind_no"), F.col(k.name).alias("matches")) for i, k in enumerate(KINDS)))
    matches = (
        rows.select("row", "owner", "repository", F.explode(per_kind).alias("k"))
        .select("row", "owner", "repository", "k.kind_no", F.posexplode("k.matches").alias("nth", "m"))
        .select("row", "owner", "repository", "kind_no", "nth", "m.*"))
    up_to_here = Window.partitionBy("row", "kind_no").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(up_to_here)
    least = F.element_at(F.array(*(F.lit(k.least) for k in KINDS)), F.col("kind_no") + 1)
    return (matches.withColumn("end", end).where(F.length("secret") >= least)
            .select("row", "owner", "repository", "kind_no", (F.col("end") - F.col("length")).alias("start"), "end",
                    F.sha2("secret", 256).alias("secret"),
                    (~F.col("secret").rlike(PLACEHOLDER) & F.col("secret").rlike("[0-9]")).alias("random")))


def scan_secrets(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    max_owners: int = MAX_OWNERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: doc_id and ``secrets``, ordered by start, then by kind as in KINDS.

    A secret has kind, start and end (in code points, end exclusive), the number
    of repositories and of owners that hold the same secret anywhere, and ``live``:
    it is no placeholder and at most ``max_owners`` owners hold it. Issued kinds are
    listed only where they look live, general ones always. Null and empty texts hold
    none; repeated rows repeat; documents without owner count as one owner's.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = staged(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), owner.alias("owner"),
        repository.alias("repository"), *(_matches(text, k).alias(k.name) for k in KINDS)), "secret-matches")
    found = staged(_candidates(rows), "secret-candidates")
    # Structs, because a distinct count skips nulls.
    holders = found.groupBy(F.col("secret").alias("held")).agg(
        F.count_distinct(F.struct("repository")).alias("n_repositories"), F.count_distinct(F.struct("owner")).alias("n_owners"))
    live = F.col("random") & (F.col("n_owners") <= max_owners)
    judged = (
        skew_safe_join(found, holders, "secret", "held", "inner", target_rows=1_000_000, spread_by=["row", "start"])
        .withColumn("live", live).where(F.col("live") | (F.col("kind_no") < len(GENERAL_KINDS))))
    name = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("kind_no") + 1)
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind_no", "end", name.alias("kind"), "n_repositories", "n_owners", "live"))).alias("secrets"))
    listed = F.transform("secrets", lambda s: F.struct(
        *(s[c].alias(c) for c in ("kind", "start", "end", "n_repositories", "n_owners", "live"))))
    return rows.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce(listed, F.array()).alias("secrets"))
