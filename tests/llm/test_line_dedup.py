from orderloom.llm.line_dedup import drop_boilerplate_lines
from orderloom.llm.queries import texts_without_boilerplate
from orderloom.llm.statements import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.builders import create_df, with_clashing_columns


def test_cleaned_texts_match_reference_sql(spark, corpus):
    cleaned_df = texts_without_boilerplate(spark, corpus)
    assert_matches_sql(cleaned_df, TEXTS_WITHOUT_BOILERPLATE_SQL, corpus)


def test_boilerplate_is_detected_per_host(spark):
    pages = [
        (1, "https://Shop.example/a", "menu\n\none\n menu\r"),
        (2, "http://me@shop.example:80?b", "half\nmenu"),
        (3, "//shop.example", "menu"),
        (4, "https://shop.example/d", "half\nown\nown\nown"),
        (5, "https://blog.example/a", "menu\nfive"),
        (6, "https://blog.example/b", None),
        (7, "https://lonely.example", "only"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "page long, url string, body string", pages)
    )
    cleaned_df = drop_boilerplate_lines(
        docs_df, max_ratio=0.5, min_pages=2, site="url", id_column="page", text="body"
    )
    assert collect_sorted_rows(
        cleaned_df, "page", "body", "n_lines", "n_dropped_lines", "lines"
    ) == [
        (1, "\none", 4, 2, "theirs"),
        (2, "half", 2, 1, "theirs"),
        (3, "", 1, 1, "theirs"),
        (4, "half\nown\nown\nown", 4, 0, "theirs"),
        (5, "menu\nfive", 2, 0, "theirs"),
        (6, None, 0, 0, "theirs"),
        (7, "only", 1, 0, "theirs"),
    ]
