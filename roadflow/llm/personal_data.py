"""Detect personal data (PII) by bootstrapping context patterns from high-precision seed formats.

Based on Agichtein and Gravano 2000, "Snowball". The corpus is scanned once for mentions (see
``identifiers``). Their distinct values are *instances* and the surrounding words are *patterns*.
Spark alternately scores the two sides of this bipartite graph: a pattern by how many of its
instances are trusted to be of one kind, and an instance by the confident patterns it appears in.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from roadflow.llm.identifiers import KINDS, MENTION_FIELDS, find_mentions
from roadflow.llm.spans import kind_rank, scan_texts, sort_spans
from roadflow.llm.steps import attach, save, save_counted


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for pattern scoring and trust propagation.

    A pattern's confidence for a kind is the total trust of its instances of that kind, divided by
    its instance count plus the smoothing term ``doubt``, so it needs several distinct instances.
    Seeds have trust 1. Discovered instances get ``decay`` times the probability that at least one
    of their patterns is correct (noisy-OR), and are at most ``max_generations`` iterations from a
    seed. Both settings limit semantic drift.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    decay: float = 0.9
    max_generations: int = 3


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, sorted by kind and start offset.

    Seeds (``is_seed``) are always reported, with ``confidence`` 1. A discovered identifier is
    reported at every occurrence, even outside the contexts it was learned from. Ties between kinds
    go to the alphabetically last. Texts with no matches get an empty list. Duplicate rows get the
    same spans and add no evidence, since only distinct instances are counted.
    """
    scanned = scan_texts(docs, find_mentions, MENTION_FIELDS)
    mentions = scanned.select("row_no", inline("found"))
    mentions = mentions.withColumn("instance", xxhash64("value"))
    candidates = mentions.filter("seed_kind IS NULL").select(
        "row_no", "instance", "start", "end"
    )
    discovered = (
        attach(candidates, propagate_trust(mentions, config), ["instance"])
        .groupBy("row_no")
        .agg(
            collect_list(_build_span("kind", "start", "end", "trust", False)).alias(
                "discovered"
            )
        )
    )
    seeds = transform(
        F.filter("found", lambda mention: mention["seed_kind"].isNotNull()),
        lambda seed: _build_span(
            seed["seed_kind"], seed["start"], seed["end"], lit(1.0), True
        ),
    )
    spans = coalesce(concat(seeds, "discovered"), seeds)
    sorted_spans = sort_spans(
        spans, lambda span: [kind_rank(KINDS, span), span["start"]]
    )
    return scanned.join(discovered, "row_no", "left").select(
        "doc_id", sorted_spans.alias("spans")
    )


def propagate_trust(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Compute the ``kind`` and ``trust`` of every seed or discovered ``instance``."""
    seeds = mentions.filter("seed_kind IS NOT NULL").groupBy("instance")
    seeds, n_trusted = save_counted(
        seeds.agg(expr("max(seed_kind) kind"), expr("1D trust"))
    )
    edges = mentions.select("instance", "kinds", explode("patterns").alias("pattern"))
    edges = save(
        edges.groupBy("pattern", "instance").agg(F.max("kinds").alias("kinds"))
    )
    sizes = save(
        edges.groupBy("pattern").agg(count("*").alias("size")).filter("size > 1")
    )

    trusted = seeds
    for _ in range(config.max_generations):
        patterns = save(_select_confident_patterns(edges, sizes, trusted, config))
        discovered = _score_instances(edges, patterns, config).join(
            seeds, "instance", "anti"
        )
        n_previous, (trusted, n_trusted) = n_trusted, save_counted(
            seeds.unionByName(discovered)
        )
        if n_trusted == n_previous:
            break
    return trusted


def _select_confident_patterns(
    edges: DataFrame, sizes: DataFrame, trusted: DataFrame, config: BootstrapConfig
) -> DataFrame:
    support = attach(edges, trusted, ["instance"]).groupBy("pattern", "kind")
    support = support.agg(_deterministic_sum(col("trust")).alias("support")).join(
        sizes, "pattern"
    )
    confidence = (col("support") / (col("size") + config.doubt)).alias("confidence")
    scored = support.select("pattern", "kind", confidence)
    return scored.filter(col("confidence") >= config.min_confidence)


def _score_instances(
    edges: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    prob_all_wrong = exp(
        _deterministic_sum(expr("log(greatest(1 - confidence, 1e-9))"))
    )
    scores = (
        attach(edges, patterns, ["pattern"])
        .filter("array_contains(kinds, kind)")
        .groupBy("instance", "kind")
        .agg((config.decay * (1 - prob_all_wrong)).alias("trust"))
    )
    best = scores.groupBy("instance").agg(F.max(struct("trust", "kind")).alias("best"))
    return best.select("instance", "best.*")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that row order cannot change threshold checks between runs."""
    return F.sum(value.cast("decimal(8, 6)")).cast("double")


def _build_span(kind, start, end, confidence, is_seed: bool) -> Column:
    schema = "struct<kind: string, start: int, end: int, confidence: double, is_seed: boolean>"
    return struct(kind, start, end, confidence, lit(is_seed)).cast(schema)
