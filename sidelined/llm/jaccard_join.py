"""A self-join of documents on the Jaccard index of their word n-grams, by a MinHash LSH forest.

1. Equal texts become one vertex, so a group of copies costs no more than one document.
2. The forest is cut into its subtrees at the shortest prefix that the target recall can need. A text that is alone in
   all of its subtrees is finished, and only the other texts are ever shuffled.
3. Near copies meet in most trees. Subtrees with the same smallest vertex are therefore searched as one *grove*, which
   takes a text to a few places instead of one per tree.
4. A large grove is cut into blocks, and each two blocks are a *tile* of bounded size. A task climbs the tile's tries,
   and verifies the candidates on their whole shingle sets. A pair belongs to the one tree in which it is closest, so
   no link is reported twice.
5. For classes, a tile reports one row per linked text rather than per pair.

A grove of many blocks is a *crowd*, whose tiles would grow with the square of its size. Its texts are first
sorted into bands, within which exact bounds prove that all pairs link or that none does (see ``crowds``). A band that
holds most of the crowd then meets only the other members. So a crowd that is clearly on one side of the threshold, like
close copies or texts with a common passage, costs linear work. One that straddles it still needs its tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidelined.llm.components import connected_components
from sidelined.llm.crowds import find_bands
from sidelined.llm.frames import Lookup, matrix_rows, spare_name, text_of, with_computed
from sidelined.llm.lsh_forest import DIGITS, Forest, closest_trees, overlaps
from sidelined.operators.folding import as_matrix
from sidelined.operators.joins import broadcast_if_small
from sidelined.operators.shaping import aggregate
from sidelined.runtime.intermediates import (
    materialize,
    materialize_columns,
    materialize_counted,
)

# A block holds about this many texts, or fewer if they have more shingles than that together.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000

# A grove of more blocks is a crowd. Up to here, all its tiles cost less than the further passes that would save some.
CROWD_BLOCKS = 8

_TILE = ("grove", "low_block", "high_block")


class JaccardJoin:
    """The links among the rows of a table with ``doc_id`` and ``text``.

    Rows are told apart by their texts, not their ids: repeated rows are copies of each other, a row with a null id
    links like any other, and rows that share an id link only if their texts do. A text with fewer words than a shingle
    is one shingle. A null or blank text has none, and links to nothing. Other columns play no part, and an empty table
    gives empty results.
    """

    def __init__(self, docs: DataFrame, forest: Forest = Forest()):
        self._docs, self._forest = docs, forest
        self._signed = materialize_columns(_signed(docs, forest), "signatures")
        measures = [
            "min(doc_id) AS first_id",
            "count(*) AS copies",
            "max(size) AS size",
            "first(labels) AS labels",
        ]
        texts = aggregate(self._signed.filter("size > 0"), ["content"], *measures)
        self._texts = materialize_columns(
            texts.withColumn("vertex", F.monotonically_increasing_id()), "texts"
        )
        members, self._member_count = materialize_counted(
            _grove_members(self._texts, forest)
        )
        self._members = members.selectExpr("*", "bigint(NULL) AS band")

    def classes(self) -> DataFrame:
        """Each row's ``doc_id``, ``class_id`` and ``n_links``.

        A class is all that links connect, directly or not, and is named by its smallest id. ``n_links`` counts the
        other rows, copies included, that reach the threshold with this one.
        """
        if (crowds := _crowds(self._members)).size:
            members, proven = self._banded(crowds)
            summaries = self._summaries(_tiles_around(members, "band")).union(proven)
        else:
            summaries = self._summaries(_tiles(self._members))
        links = aggregate(summaries, ["vertex"], "sum(links) AS links")
        linked = self._named(connected_components(summaries).join(links, "vertex"))
        return linked.join(self._signed).selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def survivors(self) -> DataFrame:
        """One whole row of each class: that with the smallest id. A null id counts as the largest."""
        original = spare_name(self._docs, "row")
        linked = self._named(self._components().selectExpr("*", "0L AS links"))
        rows = linked.join(
            self._docs.select(_content(), "doc_id", F.struct("*").alias(original))
        )
        firsts = rows.filter("component IS NOT NULL AND doc_id <=> class_id")
        kept = aggregate(
            firsts, ["component"], f"min_by({original}, content) AS {original}"
        )
        return (
            rows.filter("component IS NULL")
            .select(original)
            .union(kept.select(original))
            .select(f"{original}.*")
        )

    def pairs(self) -> DataFrame:
        """Every link between different texts: ``left_id``, ``right_id`` and ``jaccard``.

        A text is named by the smallest id among its copies; ``membership`` lists the others.
        """
        forest = self._forest

        def report(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            left, right, jaccard = _links(forest, key, tile)
            names = tile["first_id"]
            return pa.table(
                {
                    "one": names.take(left),
                    "other": names.take(right),
                    "jaccard": jaccard,
                }
            )

        found = self._search(
            _tiles(self._members), report, "one bigint, other bigint, jaccard double"
        )
        swap = "one IS NULL OR one > other"
        return found.selectExpr(
            f"if({swap}, other, one) AS left_id",
            f"if({swap}, one, other) AS right_id",
            "jaccard",
        )

    def membership(self) -> DataFrame:
        """Each row's ``doc_id``, and the ``text_id`` that stands for it in ``pairs``."""
        copied = Lookup(self._texts.filter("copies > 1").select("content", "first_id"))
        return copied.join(self._signed).selectExpr(
            "doc_id", "coalesce(first_id, doc_id) AS text_id"
        )

    def _components(self) -> DataFrame:
        """The ``component`` of each linked vertex, without most of the links that add nothing to it.

        A grove that is no crowd gets all its tiles at once. In a crowd, bands and tiles of adjacent blocks connect the
        bulk of a group of near copies, and a second pass does the rest. If most of the crowd is by then in one
        component, or is unlinked and loose, those members need to meet only the others.
        """
        if not (crowds := _crowds(self._members)).size:
            return connected_components(self._summaries(_tiles(self._members)))
        members, proven = self._banded(crowds)
        members = crowds.join(members)
        first = _tiles(members, reach="if(crowd_blocks IS NULL, blocks, 1)")
        components = Lookup(connected_components(self._summaries(first).union(proven)))
        unfinished = materialize(
            components.join(members.filter("crowd_blocks IS NOT NULL"))
        )
        remaining = _tiles_around(unfinished, "coalesce(component, band)")
        return connected_components(
            self._summaries(remaining).drop("links").union(components.table)
        )

    def _banded(self, crowds: Lookup) -> tuple[DataFrame, DataFrame]:
        """The members of all groves with their ``band``, and the links within bands in the form of ``_summaries``.

        A text that is in several crowds is compared with the core of the largest.
        """
        crowded = crowds.join(self._members).filter("crowd_blocks IS NOT NULL")
        homes = aggregate(
            crowded,
            ["vertex", "size"],
            "min_by(grove, struct(-crowd_blocks, grove)) AS grove",
        )
        texts = self._with_texts(_tiles(materialize(homes))).drop("labels", "content")
        bands = Lookup(find_bands(texts, self._forest))
        proven = bands.table.filter("links > 0").selectExpr(
            "vertex", "band AS other", "links"
        )
        return materialize(bands.join(self._members.drop("band")).drop("links")), proven

    def _named(self, found: DataFrame) -> Lookup:
        """The class and number of links of each text that has a copy, or is ``found`` with a component and links."""
        texts = (
            Lookup(found)
            .join(self._texts)
            .filter("copies > 1 OR component IS NOT NULL")
        )
        texts = texts.selectExpr(
            "content",
            "first_id",
            "coalesce(component, vertex) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        names = Lookup(aggregate(texts, ["component"], "min(first_id) AS class_id"))
        return Lookup(
            names.join(texts).select("content", "component", "class_id", "n_links")
        )

    def _summaries(self, tiles: DataFrame) -> DataFrame:
        """Per tile and linked ``vertex``: the smallest ``other`` that the tile connects it with, and its ``links``."""
        forest = self._forest

        def summarize(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            left, right, _ = _links(forest, key, tile)
            vertices = tile["vertex"].to_numpy()
            copies = tile["copies"].to_numpy()
            links = np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            roots = _smallest_connected(vertices, left, right)
            return pa.table(
                {"vertex": vertices, "other": roots, "links": links.astype(np.int64)}
            ).filter(links > 0)

        return materialize(
            self._search(tiles, summarize, "vertex bigint, other bigint, links bigint")
        )

    def _search(
        self,
        tiles: DataFrame,
        in_tile: Callable[[tuple, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Bring the texts of each tile together, and apply a function to them."""
        loaded = self._with_texts(tiles)
        spread = loaded.selectExpr(
            "*", "explode(sequence(first_partner, last_partner)) AS partner"
        ).selectExpr(
            *(
                "grove",
                "least(block, partner) AS low_block",
                "greatest(block, partner) AS high_block",
                "block",
            ),
            *(
                "trees",
                "vertex",
                "coalesce(band, vertex) AS band",
                "first_id",
                "copies",
                "size",
                "labels",
                "text",
            ),
        )
        return spread.groupBy(*_TILE).applyInArrow(in_tile, schema)

    def _with_texts(self, members: DataFrame) -> DataFrame:
        """Add each member's ``text`` and what is known of it. Only one copy of each wanted text is shuffled."""
        count = self._member_count
        wanted = self._texts.join(
            broadcast_if_small(members.select("vertex"), count), "vertex", "left_semi"
        )
        locator = wanted.selectExpr("xxhash64(content, first_id) AS locator")
        rows = self._docs.select(
            _content(), F.col("doc_id").cast("bigint"), text_of("text").alias("text")
        )
        rows = rows.selectExpr(
            "xxhash64(content, doc_id) AS locator", "content", "text"
        )
        texts = rows.join(
            broadcast_if_small(locator, count), "locator", "left_semi"
        ).dropDuplicates(["content"])
        return members.drop("size").join(wanted.join(texts, "content"), "vertex")


def _grove_members(texts: DataFrame, forest: Forest) -> DataFrame:
    """The vertices of each grove, with a bit for each of the ``trees`` in which they belong to it."""
    bits = 8 * (DIGITS - forest.root_depth)
    leaves = texts.selectExpr(
        "vertex", "size", "posexplode(labels) AS (tree, label)"
    ).selectExpr(
        f"xxhash64(tree, shiftrightunsigned(label, {bits})) AS subtree",
        "tree",
        "vertex",
        "size",
    )
    subtrees = aggregate(
        leaves, ["subtree"], "min(vertex) AS grove", "count(*) AS leaves"
    )
    shared = (
        Lookup(subtrees.filter("leaves > 1").drop("leaves"))
        .join(leaves)
        .filter("grove IS NOT NULL")
    )
    return aggregate(
        shared, ["grove", "vertex", "size"], "bit_or(shiftleft(1L, tree)) AS trees"
    )


def _blocks(chosen: str = "true") -> str:
    """An aggregate: the number of blocks that the chosen members of a grove fill."""
    shingles = f"sum(if({chosen}, least(size, {BLOCK_SHINGLES}), 0))"
    return f"ceil(greatest(count_if({chosen}) / {BLOCK_TEXTS}, {shingles} / {BLOCK_SHINGLES}))"


def _crowds(members: DataFrame) -> Lookup:
    """The groves that are crowds, and their number of ``crowd_blocks``."""
    return Lookup(
        aggregate(members, ["grove"], f"{_blocks()} AS crowd_blocks").filter(
            f"crowd_blocks > {CROWD_BLOCKS}"
        )
    )


def _tiles(
    members: DataFrame, settled: str = "false", reach: str = "blocks"
) -> DataFrame:
    """Give each member its ``block`` among the grove's ``blocks``, and the range of blocks that it forms tiles with.

    Those are at most ``reach`` blocks away. ``settled`` members have the last blocks, which do not meet each other.
    """
    sizes = aggregate(
        members,
        ["grove"],
        f"{_blocks(f'NOT {settled}')} AS open",
        f"{_blocks(settled)} AS closed",
    )
    sized = (
        Lookup(sizes.filter("open <> 1 OR closed > 0"))
        .join(members)
        .fillna({"open": 1, "closed": 0})
    )
    block = f"if({settled}, open + pmod(xxhash64(vertex), closed), pmod(xxhash64(vertex), open)) AS block"
    return (
        sized.filter("open > 0")
        .selectExpr("*", "open + closed AS blocks", block)
        .selectExpr(
            *(*members.columns, "blocks", "block"),
            f"greatest(block - {reach}, 0) AS first_partner",
            f"least(block + {reach}, if({settled}, open, blocks) - 1) AS last_partner",
        )
    )


def _tiles_around(members: DataFrame, party: str) -> DataFrame:
    """Tiles in which the members with one value of ``party`` are settled, if they are the majority of their grove.

    A smaller party would save a quarter of the pairs at most, and its part-filled blocks would add tiles.
    """
    sizes = aggregate(
        members.selectExpr("grove", f"{party} AS party"),
        ["grove", "party"],
        "count(*) AS texts",
    )
    largest = aggregate(
        sizes,
        ["grove"],
        "max_by(party, texts) AS majority",
        "max(texts) / sum(texts) AS share",
    )
    majorities = Lookup(
        largest.filter("majority IS NOT NULL AND share > 0.5").drop("share")
    )
    return _tiles(
        majorities.join(members), settled=f"coalesce({party} = majority, false)"
    )


def _content() -> Column:
    """128 bits that stand for the text."""
    return F.left(F.sha2(text_of("text"), 256), F.lit(32)).alias("content")


def _signed(docs: DataFrame, forest: Forest) -> DataFrame:
    def sign(texts: pa.Array) -> list:
        sets = [forest.shingles(text) for text in texts.to_pylist()]
        return [
            list(map(len, sets)),
            matrix_rows(np.stack(list(map(forest.labels, sets))).view(np.int64)),
        ]

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", _content())
    return with_computed(
        rows, [text_of("text")], "size int, labels array<bigint>", lambda: sign
    ).drop("text")


def _links(
    forest: Forest, key: tuple[pa.Scalar, ...], tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links that belong to a tile and to no band: the row numbers of both ends, and the Jaccard index."""
    labels = as_matrix(tile["labels"].combine_chunks(), forest.trees).view(np.uint64)
    sizes, trees, blocks, bands = (
        tile[name].to_numpy() for name in ("size", "trees", "block", "band")
    )
    own_trees = np.flatnonzero(
        np.bitwise_or.reduce(trees) >> np.arange(forest.trees) & 1
    )
    met = forest.candidates(labels[:, own_trees], sizes) & (bands[:, None] != bands)
    _, low_block, high_block = key
    if low_block != high_block:
        met &= blocks[:, None] != blocks

    left, right = np.nonzero(met)
    owned = (trees[left] >> closest_trees(labels, left, right) & 1).astype(bool)
    owned &= (
        np.minimum(sizes[left], sizes[right]) / np.maximum(sizes[left], sizes[right])
        >= forest.threshold
    )
    left, right = left[owned], right[owned]
    if not len(left):
        return left, right, np.zeros(0)

    involved = np.zeros(len(tile), bool)
    involved[left] = involved[right] = True
    place = np.cumsum(involved) - 1
    sets = [forest.shingles(text) for text in tile["text"].filter(involved).to_pylist()]
    shared = overlaps(sets)[place[left], place[right]]
    jaccard = shared / (sizes[left] + sizes[right] - shared)
    verified = jaccard >= forest.threshold
    return left[verified], right[verified], jaccard[verified]


def _smallest_connected(
    vertices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each vertex of a tile, the smallest that the tile's own links connect it with."""
    roots = vertices.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return roots
