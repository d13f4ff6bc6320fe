"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Deduplicate texts with identical shingle sets into one node.
2. Index each node by every (coordinate, value) pair in its signature. Apply prefix filtering: two
   nodes with enough collisions must share one of each node's shortest posting lists (its prefix).
3. Group posting lists with the same minimum node into a cell, so that a node is shuffled once per
   cell rather than once per list.
4. Count collisions within each cell using signatures only. Only nodes with a candidate that meets
   the match threshold are joined to their text and verified on full shingle sets.
5. Split cells too large for one task into blocks. Link nodes within each block first, so that only
   nodes outside the cell's largest component need to be compared against every block.

Tasks emit one edge per component merge, rather than all pairs in a group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.components import connected_components
from orderloom.llm.frames import (
    map_texts,
    pack_rows,
    project,
    unpack_rows,
    to_utf8_bytes,
)
from orderloom.llm.signatures import SimilarityConfig, join_tile
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage, temporary_tables

BLOCK_SHINGLES = 2**20
# Fixed overhead added to each node's shingle count, which also bounds the rows per block.
_NODE_WEIGHT = 512
# One in every N nodes is replicated to a second block to connect a large group across blocks.
_PROBE_SAMPLE_INTERVAL = 16

Materializer = Callable[[DataFrame], DataFrame]


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's smallest id).

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A task holds at
    most about two blocks of ``block_shingles`` shingles; the block size does not affect the result.

    A null text or one without words has no shingles and matches nothing. Each row is matched on its
    own text, even if its id is duplicated. A null id is used as the component id only if the
    component has no other. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    components = _with_canonical_keys(docs, similarity, id_column, text, block_shingles)
    component_id = col("keeper.id").alias("component_id")
    return components.select(col("own.id").alias(id_column), "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`near_duplicate_components`.

    All columns are returned unchanged. If rows tie for the smallest id, or have the same id and
    text, exactly one is kept.
    """
    components = _with_canonical_keys(docs, similarity, id_column, text, block_shingles)
    canonical_keys = cut_lineage(
        components.filter("own <=> keeper").select("own").distinct()
    )
    canonical_rows = pack_rows(docs, own=_row_key(id_column, text)).join(
        canonical_keys, "own"
    )
    row_number = F.row_number().over(Window.partitionBy("own").orderBy(lit(0)))
    return unpack_rows(canonical_rows.withColumn("copy", row_number).filter("copy = 1"))


def _row_key(id_column: str, text: str) -> Column:
    """Build a row key that sorts preferred rows first: by id (nulls last), then by text hash."""
    fields = {
        "unnamed": isnull(id_column),
        "id": col(id_column),
        "content": xxhash64(text),
    }
    return struct(*(expr.alias(name) for name, expr in fields.items()))


def _with_canonical_keys(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    """Return each row's key (``own``), ``n_shingles`` and canonical key (``keeper``).

    The canonical key is the smallest row key in the connected component.
    """
    texts = project(docs, own=_row_key(id_column, text), text=to_utf8_bytes(text))
    with temporary_tables(docs.sparkSession) as materialize:
        row_nodes, candidates = _compute_signatures(texts, similarity, materialize)
        roots = _link_nodes(candidates, texts, similarity, block_shingles, materialize)
        labelled = _with_component_labels(row_nodes, roots)
        canonical_keys = labelled.groupBy("label").agg(F.min("own").alias("keeper"))
        return cut_lineage(
            lookup(labelled, canonical_keys, ["label"]).drop("node", "label")
        )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from each row to its shingle set's ``node``, and the candidate nodes.

    Only candidate nodes retain their signatures. A row without shingles gets its own node.
    """
    sketch = map_texts(
        col("text"),
        "n_shingles long, digest binary, signature array<long>",
        lambda batch: [similarity.sketch(text_bytes) for text_bytes in batch],
    )
    with temporary_tables(texts.sparkSession) as materialize_temp:
        sketches = texts.select("own", sketch.alias("sketch")).select("own", "sketch.*")
        sketches = materialize_temp(
            sketches.withColumn("row", monotonically_increasing_id())
        )
        representative = F.min(
            struct("own", col("row").alias("node"), "n_shingles", "signature")
        )
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative.alias("first"))
        )
        nodes = materialize_temp(distinct_sets.select("digest", "first.*"))

        row_nodes = lookup(sketches, nodes.select("digest", "node"), ["digest"], "left")
        return (
            materialize(
                row_nodes.select(
                    "own", "n_shingles", coalesce("node", "row").alias("node")
                )
            ),
            materialize(
                _build_prefixes(nodes, similarity.matches)
                .join(nodes, "node")
                .drop("digest")
            ),
        )


def _link_nodes(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Map each linked ``node`` to its component's ``root``, excluding the roots themselves."""
    members = candidates.select(explode("cells").alias("cell"), "node", "n_shingles")
    members = materialize(_with_blocks(members, block_shingles))
    matched = _filter_candidate_members(
        members, candidates.drop("own", "cells"), similarity
    )
    members = materialize(_with_blocks(materialize(matched), block_shingles))

    nodes_to_verify = candidates.join(members, "node", "left_semi").drop(
        "cells", "n_shingles"
    )
    # Deduplicate, since rows with the same id and text would repeat a node in the join output.
    payloads = materialize(
        texts.join(nodes_to_verify, "own").dropDuplicates(["own"]).drop("own")
    )
    roots = connected_components(
        _join_tiles(_build_intra_block_tiles(members), payloads, similarity),
        materialize,
    )

    cross_block_tiles = materialize(
        _build_cross_block_tiles(
            _with_component_labels(members.filter("blocks > 1"), roots)
        )
    )
    if cross_block_tiles.isEmpty():
        return roots
    return connected_components(
        roots.union(_join_tiles(cross_block_tiles, payloads, similarity)), materialize
    )


def _build_prefixes(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``prefix`` coordinates and ``cells`` of each node that can reach ``min_matches``.

    With posting lists sorted by length, the first list shared by two matching nodes is followed by
    at least ``min_matches - 1`` more. The longest lists, which come from common passages, can
    therefore be pruned.
    """
    postings = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select(
        "node", "coordinate", F.expr("value ^ coordinate AS list")
    )
    posting_lists = postings.groupBy("list").agg(
        count("*").alias("length"), F.min("node").alias("cell")
    )
    lists_by_length = sort_array(
        collect_list(struct("length", "list", "coordinate", "cell"))
    )
    return (
        lookup(
            postings, posting_lists.filter("length > 1").hint("shuffle_hash"), ["list"]
        )
        .groupBy("node")
        .agg(lists_by_length.alias("lists"))
        .filter(F.size("lists") >= min_matches)
        .select(
            "node",
            F.slice("lists", 1, F.size("lists") - min_matches + 1).alias("lists"),
        )
        .selectExpr(
            "node", "lists.coordinate AS prefix", "array_distinct(lists.cell) AS cells"
        )
    )


def _with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add each member's ``weight`` (a fraction of a block) and its cell's number of ``blocks``."""
    weighted = members.withColumn(
        "weight", (col("n_shingles") + _NODE_WEIGHT) / block_shingles
    )
    cells = weighted.groupBy("cell").agg(
        _block_count(F.sum("weight"), count("*")).alias("blocks")
    )
    return lookup(weighted, cells, ["cell"])


def _block_count(weight: Column, n_nodes: Column) -> Column:
    return least(ceil(weight), n_nodes)


def _filter_candidate_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reduce single-block cells to groups of colliding signatures; leave larger cells unchanged."""
    edges = _join_tiles(
        _build_intra_block_tiles(members.filter("blocks = 1")), candidates, similarity
    )
    groups = edges.select(col("root").alias("cell"), explode(array("node", "root")))
    matched = (
        members.filter("blocks > 1").select("cell", "node").union(groups).distinct()
    )
    return lookup(matched, candidates.select("node", "n_shingles"), ["node"])


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(nodes, roots, ["node"], "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _block_id(block_count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("node", lit(salt)), col(block_count_col))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build a self-join tile for each block, including nodes replicated from other blocks."""
    is_replicated = pmod(F.hash("node"), lit(_PROBE_SAMPLE_INTERVAL)) == 0
    block_ids = array(
        _block_id("blocks"), when(is_replicated, _block_id("blocks", salt=1))
    )
    assignments = members.withColumn(
        "block", explode(array_distinct(array_compact(block_ids)))
    )
    assignments = assignments.withColumn("label", col("node"))
    return _build_tile_rows(
        assignments, col("block"), col("block"), posted=True, probe=True
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles comparing nodes outside a cell's largest component with all the cell's blocks."""
    weight, size = col("weight"), col("size")
    components = members.groupBy("cell", "label").agg(
        F.sum(weight).alias("weight"), count("*").alias("size")
    )
    largest = F.max(struct(size, "label", weight))
    n_probe_blocks = _block_count(
        F.sum(weight) - largest["weight"], F.sum(size) - largest["size"]
    )
    cells = components.groupBy("cell").agg(
        largest["label"].alias("main"), n_probe_blocks.alias("strays")
    )
    cell_members = lookup(members, cells.filter("strays > 0"), ["cell"])

    index_rows = cell_members.withColumn(
        "other", F.expr("explode(sequence(0L, strays - 1))")
    )
    probe_nodes = cell_members.filter("label != main")
    probe_rows = probe_nodes.withColumn(
        "other", F.expr("explode(sequence(0L, blocks - 1))")
    )
    other_block = col("other")
    return _build_tile_rows(
        index_rows, _block_id("blocks"), other_block, posted=True, probe=False
    ).union(
        _build_tile_rows(
            probe_rows, other_block, _block_id("strays"), posted=False, probe=True
        )
    )


def _build_tile_rows(
    members: DataFrame,
    index_block: Column,
    probe_block: Column,
    *,
    posted: bool,
    probe: bool,
) -> DataFrame:
    return project(
        members,
        tile=xxhash64("cell", index_block, probe_block),
        node=col("node"),
        label=col("label"),
        posted=lit(posted),
        probe=lit(probe),
    )


def _join_tiles(
    tiles: DataFrame, payloads: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        lookup(tiles, payloads, ["node"])
        .groupBy("tile")
        .applyInArrow(lambda tile: join_tile(tile, similarity), "node long, root long")
    )
