"""An exact Jaccard self-join on word shingles by vertical partitioning (after Rong and others, 2017).

The global order of shingles is cut into fragments, and each document into its segments of them. The
overlap of a pair is counted in each fragment separately, and the partial counts are summed per pair;
no step compares two whole documents. Pairs are named by the prefix filter: two similar sets share one
of their rarest shingles. Bounds from sizes, places and parities drop most of those that cannot link.

Words are runs of anything but ASCII white space, with A to Z lower-cased. A text with fewer words than
a shingle is one shingle, and a null or blank one has none and links with nothing. Texts are read whole,
and a similarity of exactly the threshold is a link. Ids follow ``corpus.one_per_id``. Other columns are
ignored, and no rows give no rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cartilha.llm.components import connected_components, with_components
from cartilha.llm.corpus import (
    build_lookup,
    one_per_id,
    text_or_empty,
    with_representatives,
    without,
)
from cartilha.llm.shingles import (
    FRAGMENT_SHIFT,
    PARITY_COLUMNS,
    profiles,
    build_segmented_sets,
)
from cartilha.sources.storage import materialize, materialize_with_metrics

# What the filters know of a document that has a shingle in its prefix. The holder with the smallest place
# leads the shingle's list: it has the fewest rarer shingles, and so lies nearest to the middle of a group.
_POSTING_COLUMNS = ("place", "doc_id", "size", "lone", *PARITY_COLUMNS)
_LONG_POSTING_LIST_SIZE = 16
_POSTINGS_PER_BLOCK = 256


class JaccardJoin:
    """The links between ``docs`` whose sets of ``width``-word shingles have a similarity of ``threshold`` or more.

    Documents with equal sets are searched for once. ``members`` has each ``doc_id`` with its
    ``n_shingles`` and the ``representative`` that stands for it.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = one_per_id(
            docs.select(col("doc_id").cast("long"), text_or_empty()), "doc_id", "text"
        )
        profiled, (postings,) = materialize_with_metrics(
            profiles(texts, width), F.sum("n_shingles")
        )
        grouped = with_representatives(
            profiled.select("doc_id", "n_shingles", "digest"), "doc_id", ["digest"]
        )
        self.members = grouped.selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles > 0, representative, doc_id) AS representative",
        )
        distinct = without(
            texts, self.members.filter("doc_id != representative").select("doc_id")
        )
        sizes = self.members.filter("doc_id = representative AND n_shingles > 0")
        self._sets = materialize(
            build_segmented_sets(
                distinct, sizes, profiled, postings or 0, width, self._threshold
            )
        )

    def links(self) -> DataFrame:
        """Every link between representatives: ``doc_id``, the smaller ``other_id``, their ``overlap`` and ``jaccard``.

        A group of near copies has a number of links that grows with the square of its size.
        """
        apart = self._prefixes().withColumn("component_id", col("doc_id"))
        return self._confirmed(
            self._pairs_with_leaders().union(self._pairs_across_components(apart))
        )

    def link_counts(self) -> DataFrame:
        """Per document: ``n_links``, the other documents that it links with directly, those with its own set too.

        It costs what ``links`` costs. Copies are counted and never paired.
        """
        copies = build_lookup(
            self.members.groupBy("representative").agg(F.count("*").alias("copies")),
            "representative",
        )
        both_ways = self.links().selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (partner, representative)"
        )
        reached = (
            copies.join(both_ways)
            .groupBy("partner")
            .sum("copies")
            .toDF("representative", "reached")
        )
        counted = build_lookup(reached, "representative").join(
            copies.join(self.members)
        )
        return counted.selectExpr(
            "doc_id", "copies - 1 + coalesce(reached, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Per document: ``n_shingles`` and ``component_id``, the smallest id that its links lead to.

        The holders of a prefix shingle are first compared with their leader only, which ties up a group
        of near copies with a linear number of pairs. Then all pairs are tried that are still in
        different components. The pairs that are never tried could not change the result.
        """
        found = connected_components(
            self._confirmed(self._pairs_with_leaders()).select("doc_id", "other_id")
        )
        remaining = self._pairs_across_components(
            with_components(self._prefixes(), "doc_id", found)
        )
        bridges, (count,) = materialize_with_metrics(
            self._confirmed(remaining).select("doc_id", "other_id"), F.count("*")
        )
        if count:
            found = connected_components(found.union(bridges))
        return with_components(self.members, "representative", found).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _suffices(self, overlap: Column) -> Column:
        union = col("size") + col("other_size") - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _may_link(self) -> Column:
        """Holds for two linked documents where they meet in the list of their rarest common shingle."""
        ahead = least(
            col("size") - col("place"), col("other_size") - col("other_place")
        )
        odd = sum(
            bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
            for name in PARITY_COLUMNS
        )
        alike = col("size") - col("lone") + col("other_size") - col("other_lone") - odd
        return self._suffices(least(ahead, shiftright(alike, 1)))

    def _prefixes(self) -> DataFrame:
        """Per document, the shared ranks among those rarest shingles of which any partner must hold one."""
        numerator, denominator = self._threshold.as_integer_ratio()
        length = expr(
            f"int(size * {denominator - numerator} DIV {denominator} + 1 - lone)"
        )
        return self._sets.withColumn(
            "prefix", F.slice(flatten("segments"), 1, length)
        ).drop("segments")

    @staticmethod
    def _holders(prefixes: DataFrame) -> DataFrame:
        listed = prefixes.select("*", posexplode("prefix").alias("place", "rank")).drop(
            "prefix"
        )
        return listed.withColumn("place", col("place") + col("lone"))

    def _pairs_with_leaders(self) -> DataFrame:
        """A long list gets a second leader by lot, in case the first is no part of the group that fills it."""
        holders = self._holders(self._prefixes()).select("rank", "doc_id", "place")
        holder = struct("place", "doc_id")
        drawn = when(
            F.count("*") > _LONG_POSTING_LIST_SIZE, min_by(holder, xxhash64("doc_id"))
        )
        chosen = array_distinct(array_compact(array(F.min(holder), drawn)))
        lists = (
            holders.groupBy("rank")
            .agg(chosen.alias("leaders"), F.count("*").alias("length"))
            .filter("length > 1")
        )
        leaders = lists.select(
            "rank", inline("leaders").alias("other_place", "other_doc_id")
        )
        # Leaders are nearly as many as holders, so broadcasting them would save nothing.
        met = (
            build_lookup(leaders, "rank", limit=0)
            .join(holders, "inner")
            .filter("doc_id != other_doc_id")
        )
        pairs = met.groupBy("doc_id", "other_doc_id").agg(
            *(F.min(at).alias(at) for at in ("place", "other_place"))
        )

        # Two documents meet in many lists, so what the filters know of them is joined to the distinct pairs only.
        known = build_lookup(self._sets.drop("segments"), "doc_id")
        one_side = known.join(pairs)
        swapped = [
            name.removeprefix("other_") if "other_" in name else f"other_{name}"
            for name in one_side.columns
        ]
        return (
            known.join(one_side.toDF(*swapped))
            .filter(self._may_link())
            .select("doc_id", "other_doc_id")
        )

    def _pairs_across_components(self, prefixes: DataFrame) -> DataFrame:
        """The holders outside their list's largest component, against the whole list in blocks."""
        holders = self._holders(prefixes)
        length = F.sum("count")
        lists = (
            holders.groupBy("rank", "component_id")
            .count()
            .groupBy("rank")
            .agg(
                F.max(struct("count", "component_id"))["component_id"].alias("largest"),
                ceil(length / _POSTINGS_PER_BLOCK).alias("blocks"),
                # A list of two was settled by the pair with its leader.
                ((length > 2) & (F.count("*") > 1)).alias("open"),
            )
        )
        unsettled = materialize(
            build_lookup(lists.filter("open").drop("open"), "rank").join(
                holders, "inner"
            )
        )
        blocks = unsettled.select(
            "rank",
            pmod(xxhash64("doc_id"), "blocks").alias("block"),
            *(
                col(name).alias(f"other_{name}")
                for name in (*_POSTING_COLUMNS, "component_id")
            ),
        )
        outsiders = unsettled.filter("component_id != largest").withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        once = expr("other_component_id = largest OR other_component_id < component_id")
        return (
            outsiders.join(blocks, ["rank", "block"])
            .filter(once & self._may_link())
            .select("doc_id", "other_doc_id")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Count the pairs' overlaps fragment by fragment, sum them, and keep the links.

        Both inputs of each join are freshly shuffled, so adaptive execution splits a leader's many pairs.
        """
        ends = greatest(*pairs.columns).alias("doc_id"), least(*pairs.columns).alias(
            "other_id"
        )
        wanted = materialize(pairs.select(*ends).distinct())

        def segments(end: str) -> DataFrame:
            needed = build_lookup(
                wanted.select(col(end).alias("doc_id")).distinct(), "doc_id"
            )
            cut = needed.join(self._sets, "left_semi").select(
                "doc_id", "size", explode("segments").alias("segment")
            )
            return cut.withColumn(
                "fragment", shiftright(col("segment")[0], FRAGMENT_SHIFT)
            )

        others = segments("other_id").toDF(
            "other_id", "other_size", "other_segment", "fragment"
        )
        partial = wanted.join(segments("doc_id"), "doc_id").join(
            others, ["other_id", "fragment"]
        )
        overlaps = partial.groupBy("doc_id", "other_id", "size", "other_size").agg(
            F.sum(size(array_intersect("segment", "other_segment"))).alias("overlap")
        )
        linked = overlaps.filter(self._suffices(col("overlap")))
        return linked.selectExpr(
            "doc_id",
            "other_id",
            "overlap",
            "overlap / (size + other_size - overlap) AS jaccard",
        )
