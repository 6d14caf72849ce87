"""Secret scanning that uses a trigram index to prefilter the documents each rule can match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    regexp_extract,
    transform,
    when,
)

from shelfgrade.functions.arrays import evaluate_once
from shelfgrade.llm.documents import doc_id, text_or_empty
from shelfgrade.llm.spans import find_matches, merge_span_arrays, make_span
from shelfgrade.llm.trigram_index import build_index, find_candidates
from shelfgrade.llm.trigram_queries import MATCH_ALL, trigram_query
from shelfgrade.scaling.joins import broadcast_if_small
from shelfgrade.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of common credential types.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s{1,4}[A-Za-z0-9+/=]{16,}+)*+",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, text, spans)`` for every row, with secret spans ordered by start and then by rule.

    Each rule runs only on the texts that match its trigram query in ``index``. The index is built on demand
    unless a prebuilt one for the same documents is passed. A rule with no required trigrams runs on all texts.
    A rule's matches are leftmost and non-overlapping; those that are too short are dropped without rescanning.

    A null text has no spans. Duplicate rows are scanned individually, and all rules run on rows with a null id.
    """
    texts = documents.select(doc_id(), "text")
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    may_match = dict.fromkeys(rules, lit(True))
    if queries:
        index = build_index(texts) if index is None else index
        candidates = materialize(find_candidates(index, list(queries.values())))
        texts = texts.join(broadcast_if_small(candidates), "doc_id", "left")
        may_match |= {
            rule: isnull("doc_id") | col("satisfies")[i]
            for i, rule in enumerate(queries)
        }
    spans = merge_span_arrays(
        [when(may_match[rule], _match_rule(rule)) for rule in rules]
    )
    return texts.select("doc_id", "text", evaluate_once(spans).alias("spans"))


def _match_rule(rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return length(secret) >= rule.min_length

    matches = F.filter(find_matches(text_or_empty(), rule.pattern), meets_min_length)
    return transform(matches, lambda match: make_span(lit(rule.kind), match))
