"""Remove boilerplate lines repeated across a site's pages, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.frames import pack_rows, project, unpack_rows
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage, temporary_tables

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
_WHITE_SPACE = " \t\x0b\x0c\r"


def extract_host(site: Column) -> Column:
    """Extract the lowercase host from a URL. Other values, such as source names, are unchanged."""
    host = regexp_extract(site, _HOST_PATTERN, 1)
    return when(host != "", lower(host)).otherwise(site)


def drop_boilerplate_lines(
    docs: DataFrame,
    *,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    site: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove per-host boilerplate from ``text`` and add ``n_lines`` and ``n_dropped_lines``.

    A line is boilerplate if it appears on more than ``max_ratio`` of a host's pages and on at least
    ``min_pages`` pages. The minimum protects small hosts, where every line has a high ratio. Lines
    are split on line feeds and trimmed before comparison. Blank lines are always kept. Counts and
    joins use only 64-bit line hashes, and the texts are shuffled once.

    Every row, including duplicates, counts as a page and is returned even if all its lines are
    removed. Pages with a null site are grouped as one host. A null text stays null and has no
    lines, but counts as a page. A line whose ratio equals ``max_ratio`` is kept. Output columns
    replace existing columns of the same name, and empty input returns an empty DataFrame.
    """
    page_key = {"page": xxhash64(id_column, site), "content": xxhash64(text)}
    with temporary_tables(docs.sparkSession) as materialize:
        line_hashes = transform(split(text, "\n"), _hash_line)
        pages = materialize(
            project(docs, **page_key, host=extract_host(col(site)), lines=line_hashes)
        )
        page_lines = pages.select(
            *page_key, "host", posexplode("lines").alias("place", "line")
        )
        boilerplate = materialize(_find_boilerplate_lines(pages, max_ratio, min_pages))
        dropped_positions = cut_lineage(
            lookup(
                page_lines.dropna(subset="line"),
                boilerplate,
                ["host", "line"],
                match_nulls=True,
            )
            .groupBy(*page_key)
            .agg(collect_set("place").alias("dropped"))
        )

    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rebuilt_text = array_join(
        transform(retained_positions, lambda pos: get("lines", pos)), "\n"
    )
    cleaned_text = when(isnull("dropped"), col("packed")[text]).otherwise(rebuilt_text)
    # A shuffle hash join gives the same plan at any input size and avoids sorting the texts.
    joined = pack_rows(docs, **page_key).join(
        dropped_positions.hint("shuffle_hash"), list(page_key), "left"
    )
    results = joined.withColumn("lines", split(col("packed")[text], "\n")).withColumns(
        {
            "packed": col("packed").withField(text, cleaned_text),
            "n_lines": zeroifnull(array_size("lines")).cast("long"),
            "n_dropped_lines": zeroifnull(array_size("dropped")).cast("long"),
        }
    )
    return unpack_rows(results, "n_lines", "n_dropped_lines")


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(_WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of every boilerplate line.

    Both counts use partial aggregation before the shuffle.
    """
    host_counts = pages.groupBy("host").agg(count("*").alias("host_pages"))
    frequent_lines = (
        pages.select("host", explode(array_distinct("lines")).alias("line"))
        .dropna(subset="line")
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup(frequent_lines, host_counts, ["host"], match_nulls=True)
        .filter(col("pages") / col("host_pages") > max_ratio)
        .select("host", "line")
    )
