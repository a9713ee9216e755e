"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Since a host
uses only a few templates, each page votes for the tag-and-class path of its best container. Votes are
aggregated per host, and a second pass extracts each page using the consensus path.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from helpsift.llm.batches import make_batched_text_udf
from helpsift.llm.corpus import stored, sanitize_text
from helpsift.llm.html_article import ScoredPage
from helpsift.llm.url_filter import extract_host
from helpsift.operators.joins import lookup_join
from helpsift.operators.sizing import spread

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2

_ARTICLE_TYPE = pa.struct([("text", pa.string()), ("path", pa.string())])


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return a materialized table of ``host``, ``pages`` (the number of voting pages) and ``winning_paths``.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so each host has at most
    1 / ``min_share`` paths. They are sorted by descending vote count, then by path. Pages with no host or no
    article text do not vote.
    """

    def find_best_paths(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [ScoredPage(html).best_path() for html in html_batch.to_pylist()],
            pa.string(),
        )

    pages_with_host = spread(_with_host(pages).filter(col("host") != ""))
    page_paths = pages_with_host.select(
        "host",
        make_batched_text_udf(find_best_paths, "string")(col("html")).alias("path"),
    )
    vote_counts = stored(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    ).dropna()
    # Spark also applies the row_number limit before the shuffle, so a host with many paths does not cause skew.
    path_rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("votes"), "path")
    )
    top_paths = vote_counts.withColumn("place", path_rank).filter(
        col("place") <= int(1 / min_share)
    )
    with_totals = top_paths.join(
        vote_counts.groupBy("host").agg(F.sum("votes").alias("pages")), "host"
    )
    consensus_paths = with_totals.filter(
        (col("votes") >= min_votes) & (col("votes") / col("pages") >= min_share)
    )
    sorted_paths = sort_array(collect_list(struct("place", "path")))["path"]
    return stored(
        consensus_paths.groupBy("host", "pages").agg(
            sorted_paths.alias("winning_paths")
        ),
        "winning-paths",
    )


def extract_articles(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, its container ``path`` and ``by_consensus`` for each row.

    ``consensus_paths`` is the output of ``find_consensus_paths``, computed from ``pages`` by default. A page with
    no host or no matching consensus path falls back to its own best container. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a single space. Null, empty or boilerplate-only HTML
    yields ''. Duplicate rows are preserved and vote separately, other columns are ignored, and empty input
    produces no rows.
    """

    def extract_batch(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        articles = [
            ScoredPage(html.as_py()).article(paths.as_py() or ())
            for html, paths in zip(html_batch, paths_batch, strict=True)
        ]
        return pa.array(articles, _ARTICLE_TYPE)

    consensus_paths = (
        find_consensus_paths(pages) if consensus_paths is None else consensus_paths
    )
    pages_with_paths = lookup_join(
        spread(_with_host(pages)), consensus_paths, "host", probe=_with_host(pages)
    )
    article = arrow_udf(extract_batch, "struct<text:string,path:string>")(
        "html", "winning_paths"
    )
    by_consensus = coalesce(
        array_contains("winning_paths", col("article.path")), lit(False)
    )
    extracted = pages_with_paths.withColumn("article", article)
    return extracted.select(
        "page_id", "url", "article.*", by_consensus.alias("by_consensus")
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        extract_host(sanitize_text("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
