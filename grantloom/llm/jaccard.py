"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

With one row per text and one column per shingle, the product of the incidence matrix with its
transpose holds all overlaps. Only the parts of it that can reach the threshold are computed:

1. Columns with a single entry add to no overlap and go. A row that is then shorter than
   ``threshold`` times its size cannot link, and goes as well.
2. Equal texts, and equal rows such as those of one filled-in template, become one weighted row.
3. The rows are clustered into blocks of bounded size.
4. With columns ordered from rare to frequent, two linked rows share one of their first columns
   (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Two
   blocks are multiplied only if they share such a column and their sizes allow a link.
5. A product is reduced where it is made, to link counts and a spanning forest, so pairs of
   documents never become rows.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    octet_length,
    posexplode,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from grantloom.functions.numbers import integer_divide
from grantloom.graph.components import connected_components, star_edges
from grantloom.llm import corpus, incidence
from grantloom.llm.batches import BATCH_BYTES
from grantloom.operators.joins import broadcast_if_small, skew_join, union_all
from grantloom.sources.scratch import materialize

# A row counts as at least this many entries of a block, which bounds the size of a product.
_LEAST_ENTRIES = 512


def similarity_classes(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_entries: int = 1 << 17,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id that links
    lead to, its own included) and ``n_links`` (the other documents that it links with directly).
    A task holds ``chunk_bytes`` of text or two blocks of about ``block_entries`` at a time.

    Counting the links in a family of many different near copies takes all its pairs of blocks.
    Without ``count_links`` there is no ``n_links``, and rows that are already known to be
    connected are not compared. The classes are the same.

    A set holds the distinct runs of ``words`` words in the whole text, however long, with A to Z
    in lower case. A shorter text is one shingle. A null, empty or blank text has none and links
    with nothing. A similarity exactly at the threshold links. Rows without an id are left out, a
    repeated id counts once with its greatest text, other columns are ignored, and an empty table
    gives no rows.
    """
    least = Fraction(threshold).limit_denominator(10**6)
    if words < 1 or not 0 < least <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold lies above 0 and up to 1."
        )
    docs = corpus.deduplicate_documents(corpus.select_id_and_text(docs))
    with corpus.workspace(docs.sparkSession) as scratch:
        texts = materialize(_group_exact_duplicates(docs))
        rows = materialize(_build_matrix_rows(docs, texts, words, least, chunk_bytes))
        members = materialize(_group_identical_rows(texts, rows, least))
        weights = members.filter("doc_id = row").select("row", "weight")
        rows = rows.filter(col("cluster").isNotNull()).join(weights, "row")
        placed = _assign_blocks(
            rows.withColumn("family", expr("bigint(NULL)")), block_entries
        )
        found = []
        if not count_links and placed.filter("split").count():
            found.append(_multiply(placed, _initial_block_pairs(placed, least), least))
            placed = _assign_blocks(_assign_families(placed, found[0]), block_entries)
        found.append(_multiply(placed, _candidate_block_pairs(placed, least), least))
        classes = _build_document_results(members, union_all(found))
        return scratch.keep(classes if count_links else classes.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The whole row of the lowest ``doc_id`` in each class of :func:`similarity_classes`."""
    classes = similarity_classes(docs, words, threshold, count_links=False)
    later = classes.filter("doc_id != component_id").select("doc_id")
    later = broadcast_if_small(later, later.count())
    return corpus.deduplicate_documents(docs).join(later, "doc_id", "left_anti")


def _group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's ``original``, the lowest id with its text, and that text's ``copies``."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize(
        docs.select("doc_id", digest, octet_length("text").alias("bytes"))
    )
    texts = digests.groupBy("digest").agg(F.min("doc_id"), count("*"))
    return skew_join(
        digests, texts.toDF("digest", "original", "copies"), "digest"
    ).drop("digest")


def _build_matrix_rows(
    docs: DataFrame, texts: DataFrame, words: int, least: Fraction, chunk_bytes: int
) -> DataFrame:
    """Chunks of texts ask the shards how frequent their shingles are, and build their rows."""
    size = texts.agg(F.sum("bytes")).first()[0] or 0
    parts = corpus.compute_num_partitions(docs.sparkSession, size, chunk_bytes)
    # An id that comes a second time, without a text, strikes a copy from its chunk. This spares
    # the texts a join, and both passes over the chunks read the same shuffle.
    copies = texts.filter("doc_id != original").select("doc_id")
    chunks = (
        docs.unionByName(copies, allowMissingColumns=True)
        .withColumn("chunk", corpus.hash_partition_id(parts, "doc_id"))
        .groupBy("chunk")
    )

    def ask(chunk: pa.Table) -> pa.Table:
        return incidence.build_frequency_requests(chunk, words, parts)

    def build(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return incidence.build_rows(chunk, answers, words, least)

    answers = (
        chunks.applyInArrow(ask, incidence.FREQUENCY_REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(incidence.answer_frequencies, incidence.FREQUENCY_RESPONSE_SCHEMA)
    )
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
        build, incidence.ROW_SCHEMA
    )


def _group_identical_rows(
    texts: DataFrame, rows: DataFrame, least: Fraction
) -> DataFrame:
    """Each document's ``row``, the documents that it stands for, and whether those all link."""
    shared = F.size("columns").cast("long")
    mutual = shared * least.denominator >= (2 * col("size") - shared) * least.numerator
    content = when(shared > 0, xxhash64("columns")).otherwise(col("row"))
    shapes = rows.select("row", "size", mutual, struct("cluster", "size", content))
    shaped = skew_join(
        texts, shapes.toDF("original", "size", "mutual", "shape"), "original"
    )
    merged = shaped.groupBy("shape").agg(
        F.min("doc_id").alias("row"), count("*").alias("weight")
    )
    return skew_join(shaped, merged, "shape").drop("shape", "bytes")


def _assign_blocks(rows: DataFrame, block_entries: int) -> DataFrame:
    """Store the rows, each with its ``block``. A large cluster is ``split`` over many."""
    load = F.sum(greatest("size", lit(_LEAST_ENTRIES))).alias("load")
    part = corpus.hash_partition_id(ceil(col("load") / block_entries), "row")
    # Block numbers start with the magnitude of the load, so the lower of two is the lighter.
    magnitude = shiftleft(floor(log2("load")), 56)
    block = magnitude + shiftrightunsigned(xxhash64("cluster", part), 8)
    return materialize(
        skew_join(rows, rows.groupBy("cluster").agg(load), "cluster")
        .withColumns({"block": block, "split": col("load") > block_entries})
        .drop("load")
    )


def _initial_block_pairs(placed: DataFrame, least: Fraction) -> DataFrame:
    """Few products that connect most of a large family: one block of each cluster stands for it."""
    blocks = placed.filter("split").select("cluster", "block").distinct()
    spokes = materialize(
        star_edges(blocks, "cluster", "block").filter("block != other")
    )
    return spokes.union(
        _candidate_block_pairs(placed.join(spokes, "block", "left_anti"), least)
    )


def _assign_families(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Give rows that these links connect one ``family``, and a cluster of their own."""
    families = connected_components(links.select("row", "root")).toDF("row", "family")
    cluster = when(isnull("family"), col("cluster")).otherwise(xxhash64("family"))
    return (
        placed.drop("family")
        .join(families, "row", "left")
        .withColumn("cluster", cluster)
    )


def _candidate_block_pairs(placed: DataFrame, least: Fraction) -> DataFrame:
    """The pairs ``block`` <= ``other`` whose product can hold a link outside of a family.

    If a column is the first that two rows share, their overlap is at most what either has from
    there on. That bounds the size of a row's partners by its ``reach``.
    """
    rest = (F.size("columns") - col("place")).cast("long")
    largest_sum = integer_divide(
        rest * (least.numerator + least.denominator), lit(least.numerator)
    )
    leading = posexplode(F.slice("columns", 1, col("leading"))).alias("place", "column")
    pattern = materialize(
        placed.select("*", leading)
        .groupBy("column", struct("family"), "block")
        .agg(count("*"), F.min("size"), F.max(largest_sum - col("size")))
        .toDF("column", "kin", "block", "rows", "smallest", "reach")
    )
    right = pattern.toDF(
        "column", "other_kin", "other", "_", "other_smallest", "other_reach"
    )
    # A block first picks the families that it has to meet, so those of one family never pair up.
    meetings = skew_join(
        pattern, right.select("column", "other_kin").distinct(), "column"
    )
    meetings = meetings.filter("kin != other_kin OR kin.family IS NULL")
    return (
        skew_join(meetings, right, ["column", "other_kin"])
        .filter("block < other OR (block = other AND (rows > 1 OR kin != other_kin))")
        .filter("smallest <= other_reach AND other_smallest <= reach")
        .select("block", "other")
        .distinct()
    )


def _multiply(placed: DataFrame, products: DataFrame, least: Fraction) -> DataFrame:
    """Per product and linked ``row``: its ``links`` there, and the lowest row they lead to."""
    content = collect_list(struct("row", "size", "weight", "columns"))
    blocks = placed.groupBy("block").agg(content)
    with_left = skew_join(products, blocks.toDF("block", "left"), "block")
    factors = skew_join(with_left, blocks.toDF("other", "right"), "other")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (incidence.link_blocks(batch, least) for batch in batches)

    return materialize(factors.mapInArrow(multiply, incidence.LINK_SCHEMA))


def _build_document_results(members: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links.select("row", "root")).toDF("row", "component")
    lowest = labels.groupBy("component").agg(F.min("row").alias("lowest"))
    linked = links.groupBy("row").agg(F.sum("links").alias("links"))
    linked = linked.join(skew_join(labels, lowest, "component"), "row")
    blank = col("size") == 0
    mutual = col("mutual")
    component = coalesce("lowest", when(mutual, col("row")), "original")
    alike = when(mutual, col("weight")).otherwise(col("copies"))
    return skew_join(members, linked, "row", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(blank, col("doc_id")).otherwise(component).alias("component_id"),
        when(blank, 0)
        .otherwise(alike - 1 + coalesce("links", lit(0)))
        .alias("n_links"),
    )
