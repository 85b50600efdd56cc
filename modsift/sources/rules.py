"""Ordered rewrite dictionaries.

The dictionaries are small, fixed lookup tables, so they are read once per
job, checked against a size bound, and turned into literal expressions that
every executor evaluates locally: no join, no shuffle and no per-row lookup
in Python. Row order (``priority``) is significant: rules cascade.
"""

from __future__ import annotations

import bisect
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.sources.tables import read_table

# Upper bound on the rules collected to build literal expressions. Larger
# dictionaries should go through the join-based lookup in
# :func:`modsift.operators.normalize.lookup_tokens`.
MAX_RULES = 200_000

DICTIONARIES = ("emoticon", "emoji_word", "phrase", "token", "compound")


@dataclass(frozen=True)
class RuleSet:
    """Dictionaries in priority order, rules with a null target left out."""

    emoticon: list[tuple[str, str]] = field(default_factory=list)
    emoji_word: list[tuple[str, str]] = field(default_factory=list)
    phrase: list[tuple[str, str]] = field(default_factory=list)
    token: list[tuple[str, str]] = field(default_factory=list)
    compound: list[tuple[str, str]] = field(default_factory=list)

    @property
    def token_resolved(self) -> dict[str, str]:
        return resolve_chains(self.token)

    @property
    def compounds(self) -> dict[str, str]:
        """Compound source to target; for a repeated source the first wins."""
        out: dict[str, str] = {}
        for source, target in self.compound:
            out.setdefault(source, target)
        return out

    @classmethod
    def from_pairs(cls, **dictionaries) -> "RuleSet":
        return cls(**{k: list(v) for k, v in dictionaries.items()})


def resolve_chains(rules: list[tuple[str, str]]) -> dict[str, str]:
    """Walk the ordered rules once from each key.

    Starting from a key, the value becomes a rule's target whenever it equals
    that rule's source, going on with the next rule. A position index per
    source keeps each walk proportional to its chain length.
    """
    positions: dict[str, list[int]] = {}
    for i, (source, _) in enumerate(rules):
        positions.setdefault(source, []).append(i)
    resolved = {}
    for start in positions:
        value, pos = start, -1
        while True:
            candidates = positions.get(value)
            if not candidates:
                break
            j = bisect.bisect_right(candidates, pos)
            if j == len(candidates):
                break
            pos = candidates[j]
            value = rules[pos][1]
        resolved[start] = value
    return resolved


def ordered_rules(rules_df: DataFrame) -> DataFrame:
    """One row per (dictionary, priority); copies of a rule collapse."""
    return rules_df.dropDuplicates(["dictionary", "priority"])


def load_rules(rules_df: DataFrame, max_rules: int = MAX_RULES) -> RuleSet:
    """Collect the dictionaries after checking that they are bounded."""
    usable = ordered_rules(rules_df).where(F.col("target_text").isNotNull())
    n = usable.count()
    if n > max_rules:
        raise ValueError(
            f"{n} rewrite rules exceed the literal-expression bound of {max_rules}; "
            "use the join-based token lookup instead"
        )
    rows = usable.select("dictionary", "priority", "source_text", "target_text").collect()
    by_dict: dict[str, list] = {d: [] for d in DICTIONARIES}
    for r in sorted(rows, key=lambda r: (r.dictionary, r.priority)):
        if r.dictionary in by_dict:
            by_dict[r.dictionary].append((r.source_text, r.target_text))
    flagged = [r for r in rows if r.dictionary == "emoticon" and _inside_link(r.source_text)]
    if flagged:
        warnings.warn(
            "emoticon rules that can break links: "
            + ", ".join(repr(r.source_text) for r in flagged),
            stacklevel=2,
        )
    return RuleSet(**by_dict)


def read_rules(spark: SparkSession, base_dir: str) -> RuleSet:
    return load_rules(read_table(spark, base_dir, "rewrite_rules"))


def _inside_link(key: str) -> bool:
    return any(key in marker for marker in ("http://", "https://", "www."))


def flag_rules(rules_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Every rule with its first warning and, for token rules, its resolved target.

    Warnings, in order of precedence: ``null_target``, ``edge_space``,
    ``upper_case`` (lower-cased text can never match), ``breaks_links`` (an
    emoticon key inside a link prefix) and ``unmatchable`` (a phrase key with
    a digit or a sentence mark, which earlier steps remove).
    """
    from modsift.functions.lookup import HashedLookup

    src = F.col("source_text")
    inside_link = (
        (F.instr(F.lit("http://"), src) > 0)
        | (F.instr(F.lit("https://"), src) > 0)
        | (F.instr(F.lit("www."), src) > 0)
    )
    warning = (
        F.when(F.col("target_text").isNull(), "null_target")
        .when(src.rlike(r"(?U)^\s|\s$"), "edge_space")
        .when(F.lower(src) != src, "upper_case")
        .when((F.col("dictionary") == "emoticon") & inside_link, "breaks_links")
        .when((F.col("dictionary") == "phrase") & src.rlike(r"[\p{Nd}.,?!]"), "unmatchable")
    )
    resolved = F.when(
        F.col("dictionary") == "token",
        F.coalesce(HashedLookup(rules.token_resolved).get(src), src),
    )
    return (
        ordered_rules(rules_df)
        .select(
            "dictionary", "priority", "source_text", "target_text",
            warning.alias("warning"), resolved.alias("resolved_target"),
        )
    )
