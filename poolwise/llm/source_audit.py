"""How far each source's choice of words strays from that of the other sources and of its whole language.

Sources are compared by count-level bitmaps: the terms of a language are numbered, and each source keeps, for every
count that occurs in it, the set of terms with that count as bits. ANDing two such sets and counting the bits tells how
many terms have count a in one source and b in the other, so a divergence is computed once per pair of counts instead of
once per term. Terms that a source lacks are never stored: what they add follows from the totals.

The terms of a language are dealt into blocks of similar total counts. Frequent terms have almost as many counts as
terms, so their blocks are a few machine words wide. Rare ones share a handful of counts and lie in wide blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed, small

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
HELD_TERMS = 300_000
PIECE_BYTES = 1 << 20

#: Letters (ASCII in lower case) stay, and all other ASCII signs become blanks.
LETTERS = bytes(
    code if code >= 128 else ord(chr(code).lower()) if chr(code).isalpha() else ord(" ") for code in range(256)
)

SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT doc_id, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS word FROM docs)
), kept AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), langs AS (
    SELECT lang, count(*)::HUGEINT AS v, sum(total)::HUGEINT AS n FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*)::HUGEINT AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), found AS (
    SELECT DISTINCT lang, source FROM docs
), sizes AS (
    SELECT lang, source, coalesce(sum(c), 0)::HUGEINT AS n FROM found LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c.c, 0) AS c, 1 + 1000000000 * (coalesce(c.c, 0) + 1) // (s.n + l.v) AS p
    FROM sizes s JOIN langs l USING (lang) JOIN kept k USING (lang)
    LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (total::HUGEINT + 1) // (n + v) AS q FROM kept JOIN langs USING (lang)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM found a JOIN found b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares JOIN overall USING (lang, term) WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 200
"""


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece of it at a time."""
    text, first = text.translate(LETTERS), 0
    while first < len(text):
        last = text.find(b" ", first + PIECE_BYTES)
        last = len(text) if last < 0 else last
        yield text[first:last].split()
        first = last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counter in occurrences.items():
            terms = pa.array(list(counter), pa.binary()).cast(pa.string())
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), len(counter)),
                pa.repeat(pa.scalar(source, pa.string()), len(counter)),
                terms,
                pa.array(counter.values(), pa.int64(), size=len(counter)),
                pa.array([documents[lang, source][term] for term in counter], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            counter, distinct = occurrences[lang, source], set()
            held -= len(counter)
            for words in _words(text.as_buffer().to_pybytes()):
                counter.update(words)
                distinct.update(words)
            documents[lang, source].update(distinct)
            held += len(counter)
            if held > HELD_TERMS:
                yield from counted()
                occurrences.clear()
                documents.clear()
                held = 0
    yield from counted()


def share(count: Column, size: Column) -> Column:
    """A count's smoothed share of `size`, in billionths and never 0; exact whatever the counts, NULL of size 0."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(SCALE)
    return (F.lit(1) + F.call_function("div", scaled, F.nullif(size.cast("decimal(20,0)"), F.lit(0)))).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """How far a share p is from q, relative to q."""
    return F.call_function("div", (p - q) * (p - q), q)


def _joint_counts(key: tuple, block: pa.Table) -> pa.Table:
    """What terms that occur in both of two sources add to their divergence, for all sources of a block of terms.

    The sums are relative to those for terms that both lack, which are added from totals.
    """
    sources, source = np.unique(block["source"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    n, word = block["n"].to_numpy(), block["word"].to_numpy()
    order = np.lexsort((word, n, source))
    source, n, word = source[order], n[order], word[order]
    bits, p, absent = (block[name].to_numpy()[order] for name in ("bits", "p", "absent"))
    first = np.flatnonzero(np.concatenate([[True], (source[1:] != source[:-1]) | (n[1:] != n[:-1])]))
    level = np.repeat(np.arange(first.size), np.diff(np.append(first, source.size)))
    bitmaps = np.zeros((word.max() + 1, first.size), np.uint64)
    bitmaps[word, level] = bits.view(np.uint64)
    source, p, absent = source[first], p[first], absent[first]
    starts = np.searchsorted(source, np.arange(sources.size + 1))

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    sums = []
    for low, high in zip(starts[:-1], starts[1:]):
        both = sum(np.bitwise_count(row[low:high, None] & row[None, :]).astype(np.int64) for row in bitmaps)
        here, none = p[low:high, None], absent[low : low + 1, None]
        more = f(here, p[None, :]) - f(here, absent[None, :]) - f(none, p[None, :]) + f(none, absent[None, :])
        sums.append(np.add.reduceat((both * more).sum(axis=0), starts[:-1]))
    one, other = (side.ravel() for side in np.meshgrid(sources, sources, indexing="ij"))
    columns = {"source": one.tolist(), "item": other.tolist(), "value": np.concatenate(sums)}
    return pa.table({"lang": pa.repeat(key[0], one.size), **columns})


def _bitmaps(kept: DataFrame) -> DataFrame:
    """The terms with each count in each source as bits.

    Returns lang, magnitude and part (a block of terms), source, n (the count), word and bits (64 terms of the block).
    """
    magnitude = F.floor(F.log2("total")).cast("int")
    width = F.greatest(F.lit(64), F.call_function("shiftright", F.lit(4096), F.col("magnitude")))
    terms = kept.withColumn("magnitude", magnitude)
    blocks = terms.where("first").groupBy("lang", "magnitude").agg(F.ceil(F.count("*") / width).alias("parts"))
    dealt = terms.join(small(blocks), ["lang", "magnitude"]).withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    place = F.dense_rank().over(Window.partitionBy("lang", "magnitude", "part").orderBy("term")) - 1
    placed = dealt.withColumn("place", place).withColumn("word", F.floor(F.col("place") / 64).cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)
    return placed.groupBy("lang", "magnitude", "part", "source", "n", "word").agg(F.bit_or(bit).alias("bits"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the others of its language, and list the words it prefers.

    `docs` has lang, source and text. Returns lang, source, part, item, value and rank. Rows of part `pair` have another
    source of the language as item and the divergence from it as value; those of part `term` have a term that the source
    uses more than its language does, `top_terms` at most. Terms are runs of letters in at least `least_documents`
    documents of the language.

    A missing text, language or source counts as empty. Each repeated row is a document of its own. Sources without
    terms are compared too, an only source has no pairs, and an empty table gives no rows.
    """
    texts = docs.select(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text"))
    )
    counted = texts.mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
    by_term = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    counts = by_term.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    totals = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("total"), F.sum("docs").over(term).alias("docs"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    )
    kept = checkpointed(totals.where(F.col("docs") >= least_documents).drop("docs"))

    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_n"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    found = texts.select("lang", "source").distinct()
    groups = found.join(own, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), "lang_n",
        (F.coalesce("source_n", F.lit(0)) + F.col("terms")).alias("size"),
    )
    groups = small(groups.withColumn("absent", share(F.lit(0), F.col("size"))))

    bitmaps = _bitmaps(kept).join(groups.select("lang", "source", "size", "absent"), ["lang", "source"])
    bitmaps = checkpointed(bitmaps.withColumn("p", share(F.col("n"), F.col("size"))).drop("size"))
    pairs = _pair_divergence(bitmaps, groups)

    preferred = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("size")).alias("p"),
        share(F.col("total"), F.col("lang_n") + F.col("terms")).alias("q"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    value = divergence(F.col("p"), F.col("q")).alias("value")
    preferred = preferred.where("p > q").select("lang", "source", "item", value)

    def listed(part: str, rows: DataFrame) -> DataFrame:
        rank = F.row_number().over(ranked).alias("rank")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)

    return listed("pair", pairs).unionByName(listed("term", preferred).where(F.col("rank") <= top_terms))


def _pair_divergence(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (each other source) and value: the divergence summed over all terms.

    Were all terms missing from both sources, each would add the same. To that come the terms of either source, counted
    by level and taken as missing from the other, and for those in both what the bitmaps tell.
    """

    def part(rows: DataFrame, source: str, item: str, value: Column) -> DataFrame:
        exact = value.cast("decimal(38,0)").alias("value")
        return rows.select("lang", F.col(source).alias("source"), F.col(item).alias("item"), exact)

    p, here, there = F.col("p"), F.col("absent"), F.col("other_absent")
    others = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    missing = groups.join(others, "lang")
    bits = F.bit_count("bits").cast("long")
    levels = bitmaps.groupBy("lang", "source", "p", "absent").agg(F.sum(bits).alias("level")).join(others, "lang")
    level = F.col("level").cast("decimal(19,0)")
    joint = bitmaps.groupBy("lang", "magnitude", "part").applyInArrow(
        _joint_counts, "lang string, source string, item string, value long"
    )
    all_missing = F.col("terms").cast("decimal(19,0)") * divergence(here, there)
    sums = [
        part(missing, "source", "other", F.coalesce(all_missing, F.lit(0))),
        part(levels, "source", "other", level * (divergence(p, there) - divergence(here, there))),
        part(levels, "other", "source", level * (divergence(there, p) - divergence(there, here))),
        part(joint, "source", "item", F.col("value")),
    ]
    total = sums[0]
    for more in sums[1:]:
        total = total.unionByName(more)
    total = total.where("source <> item").groupBy("lang", "source", "item")
    return total.agg(F.sum("value").cast("long").alias("value"))
