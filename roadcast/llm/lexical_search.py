"""Ranked search for the words of a query in all documents, by a length-stratified index.

A document's score for a term depends on how often it has the term (``tf``) and on a
normaliser ``m`` that grows with the document's length. The index keeps documents of equal
``m`` together in strata, and in a stratum lists the documents of each term by ``tf``. The
weight of a posting is then the same for a whole list and is computed once. The highest
``tf`` of each term bounds the score that any document of a stratum can reach, so strata
are visited from the highest bound down, and those that cannot beat the documents already
found are skipped.

Every task indexes its own documents, so no term's list of documents is ever gathered in
one place. Queries are answered in blocks of limited size, each by one pass over the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.textblocks import blocks, folded_words
from roadcast.session import cut_lineage, fresh_dir

#: Text indexed together in a task, in bytes.
PART_BYTES = 1 << 24
#: (query, term) pairs answered in one pass over the index, about.
BLOCK_TERMS = 10_000
#: Cells of the table of documents and terms that is scored at once.
MAX_CELLS = 1 << 22
#: Part of the normaliser that follows the document's length, in percent.
LENGTH_PERCENT = 75
STRATUM = "m: int, doc_ids: array<long>, postings: array<struct<term: string, tf: int, docs: array<int>>>"
#: Stands for a missing document id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max
LIMIT = float(1 << 53)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the bounds of each text's terms. A term is a longest run
    of ASCII letters and digits and of other characters beyond ASCII; A-Z is lower-cased."""
    table, terms, bounds = folded_words(), [], [np.zeros(1, np.int64)]
    table[table == 0] = 0x20
    for block in blocks(texts):
        offsets = pa.py_buffer(block.offsets.astype(np.int64))
        folded = pa.LargeStringArray.from_buffers(len(block), offsets, pa.py_buffer(table[block.data]))
        pieces = pc.split_pattern(folded, " ")
        flat = pieces.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        upto = np.concatenate(([0], np.cumsum(filled)))[pieces.offsets.to_numpy()]
        terms.append(flat.filter(pa.array(filled)))
        bounds.append(upto[1:] + bounds[-1][-1])
    return pa.concat_arrays(terms) if terms else pa.array([], pa.large_string()), np.concatenate(bounds)


def text_terms(text: Column) -> Column:
    """The terms of a text as ``array<string>``, repeats included; a null text has none."""

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        terms, bounds = split_terms(texts)
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), terms.cast(pa.string()))

    return run(text)


def term_count(text: Column) -> Column:
    """Number of terms of a text."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        inside, counts = folded_words() != 0, [np.zeros(0, np.int64)]
        for block in blocks(texts):
            mask = inside[block.data]
            begins = mask.copy()
            begins[1:] &= ~mask[:-1]
            edges = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[edges] = mask[edges]
            counts.append(block.count(begins))
        return pa.array(np.concatenate(counts).astype(np.int64))

    return run(text)


@dataclass
class LexicalIndex:
    """``strata`` (columns of ``STRATUM``), ``terms`` (term, df), the number of documents with a
    term, and the number of their terms. All tables are written, and serve any number of searches."""

    strata: DataFrame
    terms: DataFrame
    documents: int
    length: int


def _strata(ids: pa.Array, texts: pa.Array, documents: int, length: int) -> pa.RecordBatch:
    """Index some documents: one row for each different normaliser."""
    terms, bounds = split_terms(texts)
    sizes = np.diff(bounds)
    m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * documents // length
    filled = np.flatnonzero(sizes)
    filled = filled[np.argsort(m[filled], kind="stable")]
    levels, first, counts = np.unique(m[filled], return_index=True, return_counts=True)
    stratum, place = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    stratum[filled] = np.repeat(np.arange(len(levels)), counts)
    place[filled] = np.arange(len(filled)) - np.repeat(first, counts)

    coded = terms.dictionary_encode()
    width = max(1, len(coded.dictionary))
    pairs, tf = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + coded.indices.to_numpy(), return_counts=True)
    doc, term = pairs // width, pairs % width
    order = np.lexsort((place[doc], tf, term, stratum[doc]))
    doc, term, tf = doc[order], term[order], tf[order]
    level = stratum[doc]
    changed = np.ones(len(doc), bool)
    changed[1:] = (level[1:] != level[:-1]) | (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])
    starts = np.flatnonzero(changed)

    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(doc)).astype(np.int32)), pa.array(place[doc].astype(np.int32)))
    names = coded.dictionary.cast(pa.string()).take(pa.array(term[starts]))
    postings = pa.StructArray.from_arrays([names, pa.array(tf[starts].astype(np.int32)), lists], ["term", "tf", "docs"])
    ends = np.searchsorted(level[starts], np.arange(len(levels) + 1)).astype(np.int32)
    rows = [
        pa.array(levels.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.append(first, len(filled)).astype(np.int32)), ids.take(pa.array(filled))),
        pa.ListArray.from_arrays(pa.array(ends), postings),
    ]
    return pa.RecordBatch.from_arrays(rows, ["m", "doc_ids", "postings"])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES``, or as given if larger."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PART_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LexicalIndex:
    """Index all documents. Ids are whole numbers or null. Documents without a term, such as null and
    empty texts, count for nothing. Repeated rows are documents of their own."""
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sizes = rows.select(term_count(F.col("text")).alias("n"))
    total, length = sizes.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(batches) if length else ():
            yield _strata(part.column(0), part.column(1), total, length)

    strata = cut_lineage(rows.mapInArrow(run, STRATUM))
    lists = strata.select(F.explode("postings").alias("p"))
    terms = cut_lineage(lists.groupBy("p.term").agg(F.sum(F.size("p.docs")).alias("df")))
    return LexicalIndex(strata, terms, total, length)


class Ranking:
    """The best ``k`` documents of each query that a task has met."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # score that a further document needs

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.doc = query[rank < self.k], score[kept], doc[kept]
        self.least[query[rank == self.k - 1]] = score[order[rank == self.k - 1]]


def _visit(ranking: Ranking, m: int, ids: np.ndarray, term: np.ndarray, tf: np.ndarray, bounds: np.ndarray, docs: np.ndarray, weights: np.ndarray, reach: np.ndarray) -> None:
    """Score the documents of one stratum for every query that they can still matter to."""
    queries = np.flatnonzero((reach >= ranking.least) & (reach > 0))
    if not len(queries):
        return
    impacts = 1_000_000_000 * tf // (1000 * tf + 8 * m)
    used, column = np.unique(term, return_inverse=True)
    kind = np.float64 if reach.max() < LIMIT else np.int64  # doubles are exact up to there
    chosen = weights[np.ix_(used, queries)].astype(kind)
    column, impacts = np.repeat(column, np.diff(bounds)), np.repeat(impacts, np.diff(bounds))
    order = np.argsort(docs, kind="stable")
    docs, column, impacts = docs[order], column[order], impacts[order]
    step = max(1, MAX_CELLS // max(len(used), len(queries)))
    for low in range(0, len(ids), step):
        high = min(low + step, len(ids))
        part = slice(*np.searchsorted(docs, (low, high)))
        table = np.zeros((high - low, len(used)), kind)
        table[docs[part] - low, column[part]] = impacts[part]
        scores = table @ chosen
        least = ranking.least[queries].astype(kind)
        if high - low > ranking.k:
            least = np.maximum(least, np.partition(scores, -ranking.k, axis=0)[-ranking.k])
        row, query = np.nonzero(scores >= least)
        ranking.add(queries[query], scores[row, query].astype(np.int64), ids[low + row])


def _best(terms: list[str], weights: np.ndarray, k: int):
    """Find the best documents for a block of queries in a part of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, names = Ranking(weights.shape[1], k), pa.array(terms, pa.string())
        for batch in batches:
            m, ids, postings = (batch.column(i) for i in range(3))
            m, fields = m.to_numpy(), postings.flatten().flatten()
            number = pc.fill_null(pc.index_in(fields[0], names), -1).to_numpy()
            hit = np.flatnonzero(number >= 0)
            number, tf, lists = number[hit], fields[1].to_numpy()[hit].astype(np.int64), fields[2].take(pa.array(hit))
            ends = np.searchsorted(hit, postings.offsets.to_numpy() - postings.offsets[0].as_py())
            bounds, docs = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()

            reach = np.zeros((len(m), weights.shape[1]))
            for i in range(len(m)):
                part = slice(ends[i], ends[i + 1])
                last = np.append(number[part][1:] != number[part][:-1], True)[: ends[i + 1] - ends[i]]
                most = tf[part][last]  # postings of a term are in order of tf
                reach[i] = (1_000_000_000 * most // (1000 * most + 8 * int(m[i]))).astype(np.float64) @ weights[number[part][last]]
            for i in np.argsort(-reach.max(axis=1), kind="stable") if len(m) else ():
                low, high = ends[i], ends[i + 1]
                own = pc.fill_null(ids[int(i)].values, NO_ID).to_numpy()
                _visit(ranking, int(m[i]), own, number[low:high], tf[low:high], bounds[low : high + 1], docs[bounds[low] : bounds[high]], weights, reach[i])
        found = pa.array(ranking.doc, mask=ranking.doc == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(ranking.query), found, pa.array(ranking.score)], ["query", "doc_id", "score"])

    return run


def search(index: LexicalIndex, items: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``. Equal scores go by document id.

    An item's terms count as often as they occur in it. Items without a term that any document has
    get no rows. Rows of equal id and text are one item. Empty tables give an empty result.
    """
    spark = items.sparkSession
    asked = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).distinct()
    asked = cut_lineage(asked.select("item_id", F.monotonically_increasing_id().alias("item"), text_terms(F.col("text")).alias("terms")))
    counted = asked.select("item", F.explode("terms").alias("term")).groupBy("item", "term").agg(F.count("*").alias("times"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = cut_lineage(counted.join(index.terms, "term").select("item", "term", weight.alias("weight")))

    blocks_needed = -(-weighted.count() // BLOCK_TERMS)
    path = fresh_dir(spark, "search")
    spark.createDataFrame([], "item long, doc_id long, score long").write.parquet(path)
    for block in range(blocks_needed):
        rows = weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks_needed)) == block).toArrow()
        if not rows.num_rows:
            continue
        numbers, terms = rows["item"].combine_chunks().dictionary_encode(), rows["term"].combine_chunks().dictionary_encode()
        weights = np.zeros((len(terms.dictionary), len(numbers.dictionary)))
        weights[terms.indices.to_numpy(), numbers.indices.to_numpy()] = rows["weight"].to_numpy()
        found = index.strata.mapInArrow(_best(terms.dictionary.to_pylist(), weights, k), "query: long, doc_id: long, score: long")
        item = F.element_at(F.array(*map(F.lit, numbers.dictionary.to_pylist())), (F.col("query") + 1).cast("int"))
        found.select(item.alias("item"), "doc_id", "score").write.mode("append").parquet(path)

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
