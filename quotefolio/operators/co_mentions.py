"""Ticker co-mentions in news stories. Two tickers are linked if they share at least two stories.

The data is skewed on both keys: a market summary can mention a large fraction of all tickers, and
a popular ticker appears in a large fraction of all stories. Both results are exact. Grouping never
enumerates all ticker pairs of such a story. Pair finding does so only for tickers that also appear
in an even larger story, and distributes that work across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, least, lit, struct, when

from quotefolio import scratch
from quotefolio.functions.money import coalesce_zero
from quotefolio.operators.columns import stack
from quotefolio.operators.components import connected_components
from quotefolio.operators.joins import generate_pairs_within_groups, with_group_total


def find_news_co_mentions(news: DataFrame) -> DataFrame:
    """Return linked ticker pairs with their shared and per-ticker story counts and Jaccard index.

    Uses prefix filtering: stories are ranked by size, and each ticker's largest story is excluded
    from candidate generation. A linked pair still matches on its smaller shared story. The only
    shared story that can be missed is the lower-ranked of the two excluded ones, which is checked
    with a final join.
    """
    mentions = _get_linkable_mentions(news)
    story_rank = struct("story_size", "id")
    n_shared = col("shared")
    prefix_mentions = (
        with_group_total(mentions, ["ticker"], "id", held_back=(F.max, story_rank))
        .filter(story_rank != col("held_back"))
        .select("id", "story_size", struct("ticker", "stories", "held_back"))
    )
    a_is_lower = col("a.held_back") <= col("b.held_back")
    candidate_pairs = (
        generate_pairs_within_groups(prefix_mentions)
        .groupBy(
            col("a.ticker").alias("ticker_a"),
            col("b.ticker").alias("ticker_b"),
            col("a.stories").alias("stories_a"),
            col("b.stories").alias("stories_b"),
            least("a.held_back", "b.held_back")["id"].alias("id"),
            when(a_is_lower, col("b.ticker"))
            .otherwise(col("a.ticker"))
            .alias("ticker"),
        )
        .agg(count("*").alias("met"))
    )
    mention_lookup = mentions.select("id", "ticker", lit(1).alias("missed"))
    return (
        candidate_pairs.join(mention_lookup, ["id", "ticker"], "left")
        .withColumn("shared", col("met") + coalesce_zero("missed"))
        .filter(n_shared >= 2)
        .select("ticker_a", "ticker_b", n_shared, "stories_a", "stories_b")
        .withColumn(
            "jaccard", n_shared / (col("stories_a") + col("stories_b") - n_shared)
        )
    )


def find_co_mention_groups(news: DataFrame) -> DataFrame:
    """Assign each ticker to a connected component, using the smallest member as ``group_id``."""
    components = connected_components(
        _build_spanning_edges(_get_linkable_mentions(news))
    ).toDF("ticker", "lowest")
    members = (
        news.select("ticker")
        .distinct()
        .join(components, "ticker", "left")
        .select("ticker", coalesce("lowest", "ticker").alias("group_id"))
    )
    return with_group_total(members, ["group_id"], "ticker", group_size=(F.sum, lit(1)))


def _get_linkable_mentions(news: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``ticker``) rows with ``story_size`` and per-ticker ``stories``.

    Mentions that cannot contribute to a link are filtered out after both counts are computed.
    """
    count_agg = (F.sum, lit(1))
    mentions = (
        news.filter(col("id").isNotNull())
        .select("id", "ticker")
        .distinct()
        .transform(with_group_total, ["id"], "ticker", story_size=count_agg)
        .transform(with_group_total, ["ticker"], "id", stories=count_agg)
    )
    return scratch.write_and_read(
        mentions.filter("story_size > 1 AND stories > 1"), "mentions"
    )


def _build_spanning_edges(mentions: DataFrame) -> DataFrame:
    """Build a set of edges that spans each group and can be much smaller than the full edge set.

    Two tickers and two shared stories form a 4-cycle. Following Chiba and Nishizeki, each cycle is
    found from its highest-degree node by enumerating two-hop paths through lower-ranked nodes.
    Two paths with the same endpoints form a cycle. If the endpoints are stories, the tickers
    between them form a clique, so a star centered on the smallest ticker is enough to connect them.
    """
    story = _build_node_struct("id", "story_size", True)
    ticker = _build_node_struct("ticker", "stories", False)
    directed_edges = stack(
        mentions.select(src.alias("middle"), dst.alias("end"))
        for src, dst in ((story, ticker), (ticker, story))
    )
    first_hops = directed_edges.toDF("middle", "start").filter(
        col("start") > col("middle")
    )
    two_hop_paths = (
        first_hops.join(directed_edges, "middle")
        .filter(col("start") > col("end"))
        .select(
            col("start.is_story").alias("between_stories"),
            *[
                col(node_col)["name"].alias(node_col)
                for node_col in ("start", "middle", "end")
            ],
        )
    )
    cycles = with_group_total(
        two_hop_paths,
        ["between_stories", "start", "end"],
        spread_by="middle",
        walks=(F.sum, lit(1)),
        lowest=(F.min, col("middle")),
    ).filter(col("walks") > 1)
    edge = when(col("between_stories"), array("middle", "lowest"))
    edge = edge.otherwise(array("start", "end"))
    return cycles.select(edge[0].alias("one"), edge[1].alias("other"))


def _build_node_struct(name_col: str, degree_col: str, is_story: bool) -> Column:
    """Build a struct for a story or ticker node that sorts by degree first."""
    return struct(
        col(degree_col).alias("degree"),
        lit(is_story).alias("is_story"),
        col(name_col).alias("name"),
    )
