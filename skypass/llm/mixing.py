"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in pure Spark SQL.

A source's target divided by its size is its sampling rate: the expected number of copies of each document. The integer
part is always taken. The fractional part, a mass measured in words, is rounded pairwise: mass moves between two
documents, in a random direction that preserves both expectations, until one is fully selected or has no mass left. The
other carries the remainder into the next step. Steps run within small groups, whose remaining candidates are merged at
the next level of a tree, so no task has to hold an entire source. Total mass is conserved, whereas independent sampling
would miss a target by an error that grows with the square root of the number of documents.

One document per source reaches the root with a partial copy, which is truncated to that many leading words. Every
source therefore meets its target to the word, and every document keeps its expectation, however large it is relative
to its source.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    join_decisions,
    replace_text,
)
from skypass.operators.joins import lookup_join
from skypass.sources.scratch import materialize

# Null is a valid source, so joins use a null-safe key.
_SOURCE_KEY_EXPR = "coalesce(concat('=', source), '') AS source_key"
_CANDIDATE_COLS = "doc_id", "size", "mass"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]"


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(map(float, cycle)))[source_index % len(cycle)])
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to a table with one row per source and ``source_size`` and ``weight`` columns.

    A ``share`` of all words is allocated to the sources by weight. Each source is capped at ``max_copies`` times its
    size, and the excess is redistributed (water-filling). With sources ordered by how soon they reach their cap, the
    final words per unit of weight is the maximum left for the remaining sources after any prefix is filled to its cap,
    so a running sum replaces iterative redistribution.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_copies)).otherwise(0.0)
    saturation_order = Window.orderBy(F.try_divide(cap, weight), "source_key")
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum(size).over(all_rows) * float(share) - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0)
    )
    sources = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    return sources.withColumn(
        "target", F.least(cap, F.max("level").over(all_rows) * weight)
    ).drop("level")


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Finalise either the state's ``holder`` or ``challenger``, appending it to ``full`` if it gets an extra copy."""
    holder = state["holder"]
    total_mass = holder["mass"] + challenger["mass"]
    max_mass = F.least(holder["size"], total_mass)
    min_mass = F.greatest(total_mass - challenger["size"], F.lit(0.0))
    holder_gains = (
        challenger["draw"] * (max_mass - min_mass) < holder["mass"] - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def build_state(
            next_holder: Column, mass: Column, selected_ids: Column
        ) -> Column:
            candidate = F.struct(
                next_holder["doc_id"].alias("doc_id"),
                next_holder["size"].alias("size"),
                mass.alias("mass"),
            )
            return F.struct(candidate.alias("holder"), selected_ids.alias("full"))

        selected_state = build_state(
            donor,
            total_mass - recipient["size"],
            F.array_append(state["full"], recipient["doc_id"]),
        )
        return F.when(total_mass >= recipient["size"], selected_state).otherwise(
            build_state(recipient, total_mass, state["full"])
        )

    return F.when(holder_gains, transfer_mass(holder, challenger)).otherwise(
        transfer_mass(challenger, holder)
    )


def _deterministic_uniform(salt: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``doc_id`` and ``salt``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) / float(1 << 53)


def _sample_tree_level(candidates: DataFrame, level: int, seed: int) -> DataFrame:
    """Run pivotal sampling in random order per tree node, returning its last ``holder`` and selected ids (``full``)."""
    sort_key, draw = (
        _deterministic_uniform(f"{name}/{seed}/{level}").alias(name)
        for name in ("turn", "draw")
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct(sort_key, *_CANDIDATE_COLS, draw))
    ).alias("entrants")
    nodes = candidates.groupBy("source_key", "node").agg(sorted_candidates)
    first_candidate = F.struct(
        *(F.col("entrants")[0][name].alias(name) for name in _CANDIDATE_COLS)
    )
    initial_state = F.struct(
        first_candidate.alias("holder"), F.array().cast("array<bigint>").alias("full")
    )
    final_state = F.aggregate(
        F.slice("entrants", 2, F.size("entrants")),
        initial_state,
        _pivotal_sampling_step,
    )
    return materialize(
        nodes.select("source_key", "node", F.inline(F.array(final_state))), "duels"
    )


def _with_extra_words(
    doc_rates: DataFrame, n_leaves: int, fan_in: int, seed: int, whole_documents: bool
) -> DataFrame:
    """Add ``extra``, the number of words each document contributes beyond the whole copies in its ``rate``."""
    leaf = F.pmod(F.xxhash64(F.lit(f"leaf/{seed}"), "doc_id"), F.col("n_leaves"))
    candidates = doc_rates.withColumns(
        {"node": leaf, "mass": F.expr("size * (rate - floor(rate))")}
    ).where("mass > 0")
    levels = [_sample_tree_level(candidates, 0, seed)]
    while fan_in ** (len(levels) - 1) < n_leaves:
        next_candidates = levels[-1].selectExpr(
            "source_key", f"node div {fan_in} AS node", "holder.*"
        )
        levels.append(_sample_tree_level(next_candidates, len(levels), seed))

    rounding_unit = F.col("size") if whole_documents else F.lit(1)
    remainder = F.least(
        rounding_unit
        * F.floor(
            F.col("mass") / rounding_unit + _deterministic_uniform(f"rest/{seed}")
        ),
        "size",
    )
    partial_copies = (
        levels[-1].select("holder.*").select("doc_id", remainder.alias("rest"))
    )
    full_copies = (level.select(F.explode("full"), F.lit(None)) for level in levels)
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it would broadcast them unchecked.
    selected = (
        reduce(DataFrame.union, full_copies, partial_copies)
        .withColumn("won", F.lit(True))
        .hint("merge")
    )
    return doc_rates.join(selected, "doc_id", "left").withColumn(
        "extra", F.expr("if(won, coalesce(rest, size), 0)")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    whole_documents: bool = False,
    fan_in: int = 128,
) -> DataFrame:
    """Return each document's ``source``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    ``taken`` consists of whole ``copies`` and, for at most one document per source, a partial copy of ``part`` words.
    With ``whole_documents``, the partial copy is randomly rounded to a whole copy or none, so a source may miss its
    target by up to one document.

    ``weights`` has ``source`` and ``weight`` columns; see :func:`compute_source_targets`. Null is a valid source, and a
    source without a positive weight is not sampled. The same documents and seed give the same mix on any cluster:
    candidates are ordered by a hash of the id, with ties broken by id. Identical texts with different ids are treated
    as separate documents.

    Null, empty and blank texts have size 0 and no copies. Texts of any length are counted in full. Rows with a null id
    are dropped, duplicate ids count once, other columns are ignored, and empty input produces empty output.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), "source", F.expr(_SOURCE_KEY_EXPR), size
    )
    doc_sizes = materialize(doc_sizes, "sizes")

    weights = weights.selectExpr(_SOURCE_KEY_EXPR, "double(weight) AS weight").where(
        "weight > 0"
    )
    weights = weights.groupBy("source_key").agg(F.sum("weight").alias("weight"))
    sources = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("n_leaves"),
    )
    sources = compute_source_targets(
        sources.join(weights, "source_key", "left").fillna({"weight": 0}),
        share,
        max_copies,
    )
    sources = materialize(sources, "targets")
    n_sources, n_leaves = sources.agg(F.count("*"), F.max("n_leaves")).first()

    doc_rates = lookup_join(
        doc_sizes, sources, ["source_key"], salt=["doc_id"], lookup_rows=n_sources
    )
    doc_rates = doc_rates.withColumn(
        "rate", F.expr("if(size > 0, target / source_size, 0)")
    )
    rounded = _with_extra_words(doc_rates, n_leaves or 0, fan_in, seed, whole_documents)
    taken_expr = "size * floor(rate) + extra AS taken"
    copy_exprs = (
        "int(taken div greatest(size, 1)) AS copies",
        "taken - copies * size AS part",
    )
    return rounded.selectExpr(
        "doc_id", "source", "size", "source_size", "target", taken_expr, *copy_exprs
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate ``text`` after its first ``n_words`` words. The text must have more words than that."""
    suffix = F.element_at(
        F.split(text, F.lit(_WORD_END_PATTERN), n_words.cast("int") + 1), -1
    )
    return F.left(text, F.length(text) - F.length(suffix) - 1)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """Return one row per whole or partial document copy selected by :func:`plan_mix`, preserving all columns.

    Copies keep their ``doc_id``. The total word count of the output matches the plan exactly.
    """
    selected = plan_mix(docs, weights, share, max_copies, seed, whole_documents).where(
        "taken > 0"
    )
    joined, plan_col = join_decisions(
        deduplicate_by_key(docs),
        materialize(selected.select("doc_id", "copies", "part"), "mix"),
    )
    partial_sizes = F.array_remove(F.array(F.col(plan_col)["part"]), 0)
    exploded = joined.withColumn(
        plan_col,
        F.explode(
            F.concat(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]), partial_sizes)
        ),
    )
    text = F.when(
        F.col(plan_col) > 0, _truncate_to_words(F.col("text"), F.col(plan_col))
    ).otherwise(F.col("text"))
    return replace_text(exploded, text).drop(plan_col)
