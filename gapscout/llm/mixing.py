"""Mixing sources to target weights by temperature. Built-in functions only.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the corpus as it is, and 0
gives all sources the same weight. Each source then gets that share of a token budget. Its documents
are hashed into blocks, every epoch goes through the blocks in a new order, and the source stops when
its budget is spent. Sources and blocks are rows of tables throughout, so there can be any number of
them and a source can be of any size. Only ids and counts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.llm.corpus import document_key, text_or_empty
from gapscout.operators.ordering import running_totals
from gapscout.operators.skew import LookupTable
from gapscout.sources.scratch import materialize

# One pass over the sources tries all exponents that this many steps of bisection could ask for.
_BISECTIONS_PER_PASS = 8
_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """What a mix should achieve.

    The exponent is the largest whose weights have ``entropy_bits``; by default that is three quarters of
    the way from the corpus's own entropy to that of equal weights. If a source would then be read more
    than ``max_epochs`` times, the exponent is raised until none is. ``budget_tokens`` is by default the
    size of the corpus. Blocks have about ``block_documents`` documents.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_documents: int = 64
    seed: int = 0


def estimate_token_count() -> Column:
    """A count of tokens that needs no tokenizer: the words of ``text``, and one for its end."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def build_mixing_schedule(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """One row for each time that a document is read in the mix.

    The columns are ``doc_id``, ``source``, ``tokens``, ``epoch``, ``block``, the source's ``weight`` and
    ``budget_tokens``, the ``exponent``, and ``position`` from 0 to 1. In order of position, every
    stretch of the mix has the target weights. A source never exceeds its budget, and falls short of
    it by less than its next document. ``tokens`` is :func:`word_tokens` unless given; null or a count
    below 1 is taken as 1.

    Null is a source like any other, and a null id an id. Null and empty texts have one token, and long
    ones are counted whole. Rows equal in id, text and source all count, and are taken or left
    together. Other columns are ignored, whatever their names. No rows give no rows. A budget that
    ``max_epochs`` cannot supply raises ``ValueError``.
    """
    drawn, _ = _sample_within_budget(docs, target, tokens)
    return drawn.selectExpr("*", "explode(sequence(1, copies)) AS copy").selectExpr(
        "doc.doc_id",
        "origin.source",
        "tokens",
        "epoch",
        "block",
        "weight",
        "budget_tokens",
        "exponent",
        "(spent - (copy - 0.5D) * tokens) / budget_tokens AS position",
    )


def mix_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as :func:`mixing_schedule` reads it.

    A document's turn in each epoch follows from hashes, so it is enough to tell it where its source
    stops. Texts are shuffled only if that table of sources is too large to broadcast.
    """
    drawn, sources = _sample_within_budget(docs, target, tokens)
    stops = drawn.groupBy("origin").agg(
        F.max(_sampling_sort_key(F.col("epoch"), target.seed)).alias("last_turn")
    )
    rows = docs.select(
        F.struct("source").alias("origin"),
        document_key().alias("doc"),
        F.struct("*").alias("row"),
    )
    told = LookupTable(
        stops.join(sources.select("origin", "blocks"), "origin"), ["origin"]
    ).attach_to(rows, "inner")
    begun = F.expr("sequence(0L, last_turn.epoch)")
    epochs = F.filter(
        begun,
        lambda epoch: _sampling_sort_key(epoch, target.seed) <= F.col("last_turn"),
    )
    return (
        told.withColumn("block", _block_id(target.seed))
        .select("row", F.explode(epochs))
        .select("row.*")
    )


def compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget_tokens`` to a stored table of positive ``source_tokens``."""
    count, total, log_sum = sources.selectExpr(
        "count(*)",
        "coalesce(sum(source_tokens), 0)",
        "sum(source_tokens * log2(source_tokens))",
    ).first()
    budget = total if target.budget_tokens is None else target.budget_tokens
    exponent = norm = 1.0
    if count:
        if not 0 <= budget <= target.max_epochs * total:
            raise ValueError(
                f"{total} tokens cannot supply a budget of {budget} in {target.max_epochs} epochs"
            )
        own_entropy = math.log2(total) - log_sum / total
        wanted = (
            (own_entropy + 3 * math.log2(count)) / 4
            if target.entropy_bits is None
            else target.entropy_bits
        )
        exponent, norm = _bisect_exponent(sources, wanted, budget / target.max_epochs)
    weight = F.pow("source_tokens", exponent) / norm
    shares = {
        "exponent": F.lit(exponent),
        "weight": weight,
        "budget_tokens": F.round(weight * budget).cast("bigint"),
    }
    return sources.withColumns(shares)


def _bisect_exponent(
    sources: DataFrame, entropy_bits: float, tokens_per_epoch: float
) -> tuple[float, float]:
    """The smallest exponent that is neither more even nor more repetitive than asked, and its sum of powers.

    Both the entropy and the epochs of the smallest source fall as the exponent rises.
    """
    low = 0.0
    width = 1.0
    probes = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        width /= probes
        tried = (
            sources.select(
                "source_tokens",
                F.explode(F.sequence(F.lit(0), F.lit(probes))).alias("step"),
            )
            .select("source_tokens", (low + F.col("step") * width).alias("exponent"))
            .withColumn("power", F.pow("source_tokens", "exponent"))
            .groupBy("exponent")
            .agg(
                F.expr("sum(power) AS norm"),
                F.expr(
                    "log2(sum(power)) - sum(power * log2(power)) / sum(power) AS entropy"
                ),
                F.expr(
                    "sum(power) * min(source_tokens / power) AS tokens_before_repeating"
                ),
            )
        )
        results = sorted(tried.collect())
        allowed = (
            row for row in results if row.tokens_before_repeating >= tokens_per_epoch
        )
        found = next(
            (row for row in allowed if row.entropy <= entropy_bits), results[-1]
        )
        low = max(found.exponent - width, 0.0)
    return found.exponent, found.norm


def _sample_within_budget(
    docs: DataFrame, target: MixTarget, tokens: Column | None
) -> tuple[DataFrame, DataFrame]:
    """The turns that fit their source's budget, with the tokens ``spent`` up to each; and the sources."""
    size = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("bigint"), F.lit(1)
    ).alias("tokens")
    rows = docs.select(
        F.struct("source").alias("origin"), document_key().alias("doc"), size
    )
    sized = materialize(
        rows.groupBy("origin", "doc", "tokens").agg(F.count("*").alias("copies"))
    )
    all_copies = F.sum(F.col("tokens") * F.col("copies"))
    block_count = F.ceil(F.count("*") / target.block_documents).alias("blocks")
    totals = materialize(
        sized.groupBy("origin").agg(all_copies.alias("source_tokens"), block_count)
    )
    sources = LookupTable(compute_source_weights(totals, target), ["origin"])
    in_blocks = sources.attach_to(sized, "inner").withColumn(
        "block", _block_id(target.seed)
    )

    visits = (
        in_blocks.groupBy("origin", "block", "source_tokens", "budget_tokens")
        .agg(all_copies.alias("block_tokens"))
        .withColumn(
            "epoch",
            F.expr(
                "explode(sequence(0L, greatest(budget_tokens - 1, 0) DIV source_tokens))"
            ),
        )
        .withColumn(
            "block_turn", _permutation_hash("block", F.col("epoch"), target.seed)
        )
    )
    begun = (
        running_totals(
            visits,
            ["origin"],
            ["epoch", "block_turn", "block"],
            {"after_block": "block_tokens"},
        )
        .withColumn("before_block", F.expr("after_block - block_tokens"))
        .filter("before_block < budget_tokens")
        .select("origin", "block", "epoch", "before_block")
    )
    in_block = Window.partitionBy("origin", "block", "epoch").orderBy(
        _permutation_hash("doc", F.col("epoch"), target.seed)
    )
    spent = F.col("before_block") + all_copies.over(in_block)
    turns = in_blocks.join(begun, ["origin", "block"]).withColumn("spent", spent)
    return turns.filter("spent <= budget_tokens"), sources.table


def _block_id(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc"), F.col("blocks"))


def _permutation_hash(unit: str, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "origin", unit)


def _sampling_sort_key(epoch: Column, seed: int) -> Column:
    """Sorts the readings of a source's documents."""
    return F.struct(
        epoch.alias("epoch"),
        _permutation_hash("block", epoch, seed).alias("block_turn"),
        "block",
        _permutation_hash("doc", epoch, seed).alias("doc_turn"),
    )
