"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by its coordinate-value pairs, or *tokens*. Two nodes with enough tokens in
   common must share one of their rarest, so only those are kept. This prefix filter eliminates
   most nodes.
3. Nodes are grouped into bounded-size blocks. The blocking key (``home``) is the smallest node in
   any of a node's posting lists. Within a block, the lists are merged, collisions are counted and
   candidate pairs are verified on their full shingle sets (``minhash.py``). Oversized groups are
   hash-partitioned with two different seeds, which connects a group of any size in linear work.
4. Posting lists whose nodes are all connected cannot yield new edges. In each remaining list, every
   block with a node outside the list's largest component (``stray``) is compared with every other
   block of that list. No candidate is lost, and document pairs are never materialized as rows.
"""

import itertools
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotefolio.llm.frames import (
    as_arrow_function,
    document_key,
    join_skewed,
    materialize,
    text_bytes,
    join_document_attributes,
)
from quotefolio.llm.minhash import MinHash
from quotefolio.operators.components import connected_components

# Target block size in shingles. Each node adds NODE_WEIGHT of overhead to its shingle count.
BLOCK_WEIGHT = 500_000
NODE_WEIGHT = 1000


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Group similar documents using ``minhash`` (default: Jaccard >= 0.75 on 5-word shingles).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Every match is verified on the full shingle sets. All rows are
    preserved, and these columns are added or overwritten:

    - ``n_shingles``: the number of distinct shingles.
    - ``component_id``: the smallest id in the document's connected component.
    - ``kept``: whether ``component_id`` is the document's own id.

    Null, empty and blank texts have no shingles and never match. Rows that share an id are each
    matched on their own text. A null id is kept only if its group has no other id. ``block_weight``
    bounds per-task memory in shingles, unless one text exceeds it, and does not affect the result.
    """
    groups = _find_duplicate_groups(docs, minhash or MinHash(), block_weight)
    attributes = groups.select(
        "document", "n_shingles", col("first.doc_id").alias("component_id")
    )
    component_id = when(isnull("n_shingles"), col("doc_id")).otherwise(
        col("component_id")
    )
    return join_document_attributes(docs, attributes).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by smallest text hash. Texts without
    words are ungrouped and retained. Rows with the same id and text are deduplicated arbitrarily.
    """
    groups = _find_duplicate_groups(docs, minhash or MinHash(), block_weight)
    duplicates = groups.filter(col("document") != col("first"))
    return (
        docs.select(document_key().alias("document"), struct("*").alias("row"))
        .dropDuplicates(["document"])
        .join(duplicates, "document", "anti")
        .select("row.*")
    )


def _find_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return ``document``, ``n_shingles`` and the group's ``first`` document per non-blank text."""
    sketches = materialize(_compute_sketches(docs, minhash), "sketches")
    node_ids = sketches.groupBy("digest").agg(F.min("row").alias("node"))
    members = join_skewed(sketches.drop("tokens"), node_ids, ["digest"])
    members = materialize(members.drop("digest"), "members")
    nodes = members.filter(col("row") == col("node")).drop("row")

    signatures = sketches.select(col("row").alias("node"), "tokens").join(
        nodes, "node", "semi"
    )
    postings = materialize(
        _build_prefix_postings(signatures, minhash.min_matches), "postings"
    )
    texts = materialize(
        _get_node_texts(docs, nodes.join(postings, "node", "semi")), "texts"
    )
    components = _ComponentLinker(minhash, texts, block_weight).connect(postings)

    doc_components = (
        members.dropDuplicates(["document"])
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    representatives = doc_components.groupBy("component").agg(
        F.min("document").alias("first")
    )
    return join_skewed(doc_components, representatives, ["component"]).select(
        "document", "n_shingles", "first"
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    @arrow_udf("n_shingles long, digest binary, tokens array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return minhash.sketch(texts)

    # Mark the UDF nondeterministic so that the filter below does not evaluate it twice.
    sketch_udf = sketch.asNondeterministic()
    return (
        docs.select(
            document_key().alias("document"), sketch_udf(text_bytes()).alias("sketch")
        )
        .select(monotonically_increasing_id().alias("row"), "document", "sketch.*")
        .filter(col("n_shingles") > 0)
    )


def _build_prefix_postings(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Build prefix-filtered posting lists by dropping each node's most frequent tokens.

    Returns ``token``, ``node`` and ``head``, the smallest node in the list. Tokens unique to one
    node are the rarest, so they count towards its prefix but need no posting list.
    """
    postings = signatures.select("node", explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    prefixes = (
        join_skewed(postings, shared_tokens, ["token"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= min_matches)
        .select("token", "node")
    )
    prefixes = materialize(prefixes, "prefixes")
    list_stats = prefixes.groupBy("token").agg(
        F.min("node").alias("head"), count("*").alias("count")
    )
    return join_skewed(
        prefixes, list_stats.filter(col("count") > 1).drop("count"), ["token"]
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``weight`` and ``text`` for the given nodes."""
    return (
        docs.select(document_key().alias("document"), text_bytes().alias("text"))
        .join(nodes, "document")
        .select("node", (col("n_shingles") + NODE_WEIGHT).alias("weight"), "text")
        .dropDuplicates(["node"])
    )


class _ComponentLinker:
    """Compare nodes that share posting lists and track their connected components."""

    def __init__(self, minhash: MinHash, texts: DataFrame, block_weight: int):
        self.minhash = minhash
        self.texts = texts
        self.block_weight = block_weight
        self.components = texts.select("node", col("node").alias("component"))

    def connect(self, postings: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for every node in the posting lists.

        A node is unresolved if it is outside the largest component of one of its lists. The linear
        within-block pass repeats, with one representative per list and component, as long as it
        halves the unresolved nodes and they fill more than a few blocks. An exhaustive cross-block
        pass handles the remainder.
        """
        representatives = postings
        num_unresolved = math.inf
        for iteration in itertools.count():
            self._link(self._within_homes(representatives, iteration))
            postings = materialize(self._open_lists(postings), "postings")
            prev_unresolved = num_unresolved
            num_unresolved = postings.filter("stray").select("node").distinct().count()
            if (
                num_unresolved * NODE_WEIGHT <= 20 * self.block_weight
                or 2 * num_unresolved > prev_unresolved
            ):
                break
            representatives = postings.groupBy("token", "head", "component").agg(
                min_by("node", xxhash64("node", lit(iteration))).alias("node")
            )
        if num_unresolved:
            self._link(self._across_blocks(postings))
        return self.components

    def _homes(self, postings: DataFrame) -> DataFrame:
        """Return each ``node``, its blocking key (``home``) and the key's block count (``slices``)."""
        blocking_keys = postings.groupBy("node").agg(F.min("head").alias("home"))
        blocking_keys = blocking_keys.join(self.texts.select("node", "weight"), "node")
        num_blocks = ceil(F.sum("weight") / self.block_weight).alias("slices")
        return join_skewed(
            blocking_keys, blocking_keys.groupBy("home").agg(num_blocks), ["home"]
        )

    def _within_homes(self, postings: DataFrame, iteration: int) -> DataFrame:
        blocks = array(_block_id(2 * iteration), _block_id(2 * iteration + 1))
        blocks = F.slice(blocks, 1, least("slices", lit(2)).cast("int"))
        return self._homes(postings).select(
            "node", explode(blocks).alias("tile"), lit(False).alias("visitor")
        )

    def _across_blocks(self, postings: DataFrame) -> DataFrame:
        node_blocks = self._homes(postings).select("node", _block_id(0).alias("block"))
        node_blocks = materialize(node_blocks, "blocks")
        token_blocks = postings.join(node_blocks, "node").groupBy("token", "block")
        token_blocks = token_blocks.agg(F.max("stray").alias("stray"))
        unresolved_blocks = token_blocks.filter("stray").select(
            "token", col("block").alias("other")
        )
        tiles = (
            join_skewed(token_blocks, unresolved_blocks, ["token"])
            .select(array_distinct(sort_array(array("block", "other"))).alias("tile"))
            .distinct()
            .select("tile", posexplode("tile").alias("side", "block"))
        )
        is_probe_side = (col("side") > 0).alias("visitor")
        return tiles.join(node_blocks, "block").select("node", "tile", is_probe_side)

    def _link(self, tiles: DataFrame) -> None:
        """Run a similarity join per tile of ``(node, tile, visitor)`` and merge linked components."""
        edges = (
            tiles.join(self.components, "node")
            .join(self.texts, "node")
            .select("tile", "component", "text", "visitor")
            .groupBy("tile")
            .applyInArrow(
                as_arrow_function(self.minhash.link), "component long, other long"
            )
        )
        component_mapping = connected_components(edges).toDF("component", "merged")
        components = self.components.join(
            component_mapping, "component", "left"
        ).select("node", coalesce("merged", "component").alias("component"))
        self.components = materialize(components, "components")

    def _open_lists(self, postings: DataFrame) -> DataFrame:
        """Keep posting lists that span multiple components, adding ``component`` and ``stray``."""
        postings = postings.select("token", "node").join(self.components, "node")
        unresolved_lists = (
            postings.groupBy("token", "component")
            .agg(count("*").alias("nodes"), F.min("node").alias("head"))
            .groupBy("token")
            .agg(
                count("*").alias("components"),
                F.min("head").alias("head"),
                F.max(struct("nodes", "component")).alias("main"),
            )
            .filter(col("components") > 1)
        )
        is_unresolved = col("component") != col("main.component")
        return join_skewed(postings, unresolved_lists, ["token"]).select(
            "token", "node", "head", "component", is_unresolved.alias("stray")
        )


def _block_id(seed: int) -> Column:
    """Return a node's block id by salting its blocking key with a seeded hash of the node."""
    return xxhash64("home", lit(seed), pmod(xxhash64("node", lit(seed)), "slices"))
