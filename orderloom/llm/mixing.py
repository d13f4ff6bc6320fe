"""Mix sources to target weights with pivotal sampling, using only DataFrame functions.

At a sampling rate of 1.4, each document in a source gets one copy and a 40% probability of another.
Independent Bernoulli sampling would only meet the target in expectation. Instead, pivotal sampling
(Deville and Tillé, 1998) pairs documents with fractional copies and randomly transfers mass between
them until one is rounded up or down. This preserves both each document's inclusion probability and
the source total. It runs as a tree reduction: each small group passes its one unresolved document
to the next level, so no aggregation collects more than one small group.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.frames import pack_rows, project, unpack_rows
from orderloom.operators.frames import union_by_name
from orderloom.operators.skew import lookup, add_row_numbers, repeat_rows, running_total
from orderloom.scratch import cut_lineage, temporary_tables


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are sorted in code point order, with nulls last.
    """
    sources = project(docs, source=col(source)).distinct()
    ranked = running_total(sources, [], [asc_nulls_last("source")], lit(1), "rank")
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    source: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Build a sampling plan, adding ``size``, ``source_size``, ``target`` and ``copies`` per row.

    The budget, ``share`` of the total size, is allocated by ``weights``, a table of ``source`` and
    ``weight``. Each source's target is capped at ``max_copies`` times its size, and the excess is
    redistributed to the others. Each source's sampled size is within half of one document's size of
    its target. The plan is deterministic for the same rows and seed, regardless of partitioning.
    The input is materialized once, so select only the columns you need.

    Null is treated as a regular source. Sources without a positive weight are not sampled, nor are
    rows with a null or non-positive size, which counts as 0. Duplicate rows and rows with a null id
    are rounded individually. Output columns replace existing columns of the same name, and empty
    input returns an empty DataFrame.
    """
    packed_docs = cut_lineage(
        pack_rows(
            docs,
            source=col(source),
            size=greatest(size.cast("long"), lit(0)),
            identity=xxhash64(id_column),
            row=monotonically_increasing_id(),
        )
    )
    with temporary_tables(docs.sparkSession) as materialize:
        sources = materialize(_get_source_weights(packed_docs, weights))
        targets = _with_targets(sources, share, max_copies)

        # Generated row ids depend on partitioning, so derive the random draw from row content.
        content_keys = ["identity", "source", "size"]
        numbered = add_row_numbers(
            packed_docs.drop("packed"), content_keys, ["row"], "repeat"
        )
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        units = materialize(
            lookup(numbered, targets, ["source"], match_nulls=True).withColumns(
                {"draw": xxhash64(lit(seed), *content_keys, "repeat"), "rate": rate}
            )
        )
        max_source_docs = sources.agg(F.max("docs")).first()[0] or 1
        rounded_up = _select_rounded_up_rows(
            units, max_source_docs, fan_in, materialize
        ).withColumn("extra", lit(1))
        copies = (floor("rate") + zeroifnull("extra")).cast("int").alias("copies")
        plan = cut_lineage(
            units.join(rounded_up, "row", "left").select(
                "row", "source_size", "target", copies
            )
        )
    return unpack_rows(
        packed_docs.join(plan, "row"), "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    **options: float,
) -> DataFrame:
    """Return each row, unchanged, as many times as :func:`plan_mix` specifies given ``options``.

    Planning excludes the texts, which are shuffled at most once. Rows with the same id, source and
    text are treated as interchangeable.
    """
    join_key = struct(
        xxhash64(id_column, source).alias("doc"), xxhash64(text).alias("content")
    )
    metadata = project(
        docs, key=join_key, doc_id=col(id_column), source=col(source), size=size
    )
    plan = plan_mix(metadata, weights, col("size"), **options)
    copy_counts = cut_lineage(
        plan.groupBy("key").agg(
            expr("int(sum(copies) div count(*)) AS each"),
            expr("sum(copies) % count(*) AS rest"),
        )
    )

    joined = pack_rows(docs, key=join_key).join(copy_counts, "key")
    mix = joined.select(explode(array_repeat("packed", col("each"))).alias("packed"))
    if not copy_counts.filter("rest > 0").isEmpty():
        # Duplicate rows share a join key, so replicate just one of them to cover the remainder.
        remainder_rows = joined.filter("rest > 0").dropDuplicates(["key"])
        mix = mix.union(
            repeat_rows(remainder_rows.drop("key"), "rest", "copy").select("packed")
        )
    return unpack_rows(mix)


def _get_source_weights(docs: DataFrame, weights: DataFrame) -> DataFrame:
    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("docs")
    source_sizes = docs.groupBy("source").agg(*agg_exprs)
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = lookup(source_sizes, max_weights, ["source"], "left", match_nulls=True)
    return weighted.withColumn("weight", greatest("weight", lit(0.0)))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` size using water-filling.

    The size per unit of weight increases until all excess from capped sources is redistributed.
    """
    cap = max_copies * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = next_scale


def _select_rounded_up_rows(
    units: DataFrame,
    max_source_docs: int,
    fan_in: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``row`` id of each sampling unit whose fractional copy is rounded up."""
    mass = (col("rate") % 1 * col("size")).alias("mass")
    unresolved = units.select(
        "source",
        pmod("draw", ceil(col("docs") / fan_in)).alias("node"),
        struct("draw", "row", "size", mass).alias("unit"),
    ).filter("unit.mass > 0")

    units_by_draw = sort_array(collect_list("unit"))
    selected_dfs = []
    n_nodes = max_source_docs
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / fan_in)
        grouped = unresolved.groupBy("source", "node").agg(units_by_draw.alias("units"))
        sampled = materialize(
            grouped.select(
                "source", "node", _pivotal_sample(col("units")).alias("outcome")
            )
        )
        selected_dfs.append(sampled.select(explode("outcome.won").alias("row")))
        unresolved = sampled.select(
            "source", expr(f"node div {fan_in} AS node"), "outcome.unit"
        )
    # The last unit of each source cannot be paired, so round it to get closest to the target.
    return union_by_name(
        *selected_dfs,
        unresolved.filter("2 * unit.mass >= unit.size").select("unit.row"),
    )


def _pivotal_sample(units: Column) -> Column:
    """Run sequential pivotal sampling over an array of units.

    Return a struct of the selected row ids (``won``) and the remaining unresolved ``unit``.
    """
    initial_state = _build_sampling_state(units[0], array().cast("array<long>"))
    return aggregate(F.slice(units, 2, F.size(units)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, candidate: Column) -> Column:
    """Transfer as much mass as possible to one of two units, preserving both expected masses."""
    pivot, selected_ids = state["unit"], state["won"]
    total_mass = pivot["mass"] + candidate["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        excess = total_mass - recipient["size"]
        recipient_selected = _build_sampling_state(
            donor.withField("mass", excess),
            array_append(selected_ids, recipient["row"]),
        )
        donor_rejected = _build_sampling_state(
            recipient.withField("mass", total_mass), selected_ids
        )
        return when(excess >= 0, recipient_selected).otherwise(donor_rejected)

    gain = least(candidate["mass"], pivot["size"] - pivot["mass"])
    loss = least(pivot["mass"], candidate["size"] - candidate["mass"])
    uniform_draw = (
        shiftrightunsigned(xxhash64(pivot["draw"], candidate["draw"]), 11) / 2.0**53
    )
    to_pivot = uniform_draw * (gain + loss) < loss
    return when(to_pivot, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _build_sampling_state(unit: Column, selected_ids: Column) -> Column:
    return struct(unit.alias("unit"), selected_ids.alias("won"))
