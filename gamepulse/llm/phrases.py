"""Phrases whose words stand together more often than chance, for each language.

Counting every phrase of a corpus whole would shuffle several times its text, and nearly
all phrases are rare. A phrase can only be frequent if each pair of neighbouring words in it
is. So the chunks first learn which words and pairs may be frequent (see :func:`_likely`), and
then send only those and longer phrases made of such pairs, counted, to be added up exactly.

The frequent phrases are kept in two orders: by their first words, and by their last words.
Every part of a frequent phrase is frequent too. So in the first order the beginnings of a
phrase are the rows last passed before it, and the row after it is its shortest
continuation; in the second order the same holds for its endings. Two passes over sorted
rows thus give the counts of all parts and whether a longer phrase always takes its place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.chunks import Layout, arrays, deal, plan_layout, slice_cuts
from gamepulse.llm.words import Words, hash_ngrams, hash_words, mix, split_words, word_array
from gamepulse.operators.topk import first_k_per_group
from gamepulse.session import checkpoint_root

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False


def _read(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
    """A chunk's words, the places whose word and the next one stand in one piece, and codes of all words and these pairs."""
    words = split_words(table["text"], _WORD, lower=True)
    text = np.repeat(np.arange(len(table)), np.diff(words.bounds))
    piece = np.append(0, np.cumsum(_BREAKS[words.data], dtype=np.int64))[words.starts] + text
    at = np.flatnonzero(piece[1:] == piece[:-1])
    lang = np.array([zlib.crc32(x.encode()) for x in table["lang"].to_pylist()], np.uint64)
    single = hash_words(words)
    return words, at, mix(np.concatenate([single ^ lang[text], hash_ngrams(single, 2)[at] ^ lang[text[at]]]))


def _likely(dealt: DataFrame, layout: Layout, least: int) -> DataFrame:
    """For each chunk, one bit for each of its distinct words and pairs: whether the corpus may have it ``least`` times.

    Chunks send 32 bits of each code, and its count where it is above one. The counts are
    added up in a table of cells for each slice of codes; codes that share a cell are
    estimated too high, never too low.
    """

    def send(key, table):
        codes, counts = np.unique(_read(table)[2], return_counts=True)
        cuts = slice_cuts(codes, layout.slices)
        out = {"slice": [], "chunk": [], "codes": [], "many": [], "counts": []}
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            many = np.flatnonzero(counts[a:b] > 1).astype(np.int32)
            out["slice"].append(k)
            out["chunk"].append(key[0].as_py())
            out["codes"].append(codes[a:b].astype(np.uint32).tobytes())
            out["many"].append(many.tobytes())
            out["counts"].append(counts[a:b][many].astype(np.int64).tobytes())
        return pa.table(out)

    def merge(key, table):
        codes = arrays(table["codes"], np.uint32)
        shift = np.uint32(32 - min(31, max(8, (2 * sum(map(len, codes))).bit_length())))
        cells = np.zeros(1 << int(32 - shift), np.int64)
        for own, many, counts in zip(codes, arrays(table["many"], np.int32), arrays(table["counts"], np.int64), strict=True):
            np.add.at(cells, own >> shift, 1)
            np.add.at(cells, own[many] >> shift, counts - 1)
        bits = [np.packbits(cells[own >> shift] >= least).tobytes() for own in codes]
        return pa.table({"chunk": table["chunk"], "slice": table["slice"], "likely": bits})

    return (
        dealt.groupBy("chunk")
        .applyInArrow(send, "slice long, chunk long, codes binary, many binary, counts binary")
        .groupBy("slice")
        .applyInArrow(merge, "chunk long, slice long, likely binary")
        .repartition(layout.partitions, "chunk")
    )


def count_phrases(
    docs: DataFrame, least: int, longest: int = 5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f``: all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase has the number of all words.
    """
    layout = plan_layout(docs, text_col)
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und"))
    dealt = deal(docs, layout, id_col, text_col, lang=lang)

    def count(key, table, answers):
        words, at, codes = _read(table)
        distinct, place = np.unique(codes, return_inverse=True)
        cuts, likely = slice_cuts(distinct, layout.slices), np.zeros(len(distinct), bool)
        for k, bits in zip(answers["slice"].to_pylist(), arrays(answers["likely"], np.uint8), strict=True):
            likely[cuts[k] : cuts[k + 1]] = np.unpackbits(bits)[: cuts[k + 1] - cuts[k]]
        likely = likely[place]
        joined = np.zeros(len(words.starts) + 1, bool)  # a likely pair starts here
        joined[at[likely[len(words.starts) :]]] = True

        langs = table["lang"].combine_chunks().dictionary_encode()
        own_lang = np.repeat(langs.indices.to_numpy(), np.diff(words.bounds))
        encoded = word_array(words).dictionary_encode()
        ids, names = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()
        totals = np.bincount(own_lang, minlength=len(langs.dictionary))
        out_lang, out_phrase, out_count = [np.arange(len(totals))], [b""] * len(totals), [totals]
        # The phrase of so many words that starts at a place, as a number; first of none, then of one word more each time.
        phrase = own_lang.astype(np.int64)
        begin = np.flatnonzero(likely[: len(words.starts)])
        for size in range(1, longest + 1):
            _, first, number, f = np.unique(
                phrase[begin] << 32 | ids[begin + size - 1], return_index=True, return_inverse=True, return_counts=True
            )
            phrase[begin] = number
            first = begin[first]
            out_lang.append(own_lang[first])
            out_count.append(f)
            out_phrase += [b" ".join([names[i] for i in row]) for row in ids[first[:, None] + np.arange(size)].tolist()]
            begin = begin[joined[begin + size - 1]]
        return pa.table(
            {
                "lang": langs.dictionary.take(pa.array(np.concatenate(out_lang))),
                "phrase": pa.array(out_phrase, pa.binary()).cast(pa.string()),
                "f": np.concatenate(out_count).astype(np.int64),
            }
        )

    sent = dealt.groupBy("chunk").cogroup(_likely(dealt, layout, least).groupBy("chunk"))
    counted = sent.applyInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.where((F.col("f") >= least) | (F.col("phrase") == ""))


def _pass_in_order(phrases: DataFrame, order: str, longest: int, part: str, replaced: str) -> DataFrame:
    """One pass over the phrases sorted by the word lists in ``order``.

    Adds ``part``: the counts of the phrase's first 2, 3, ... words in that order; and
    ``replaced``: whether one more word always follows it.
    """
    heads = Window.partitionBy("lang", F.col(order)[0], F.col(order)[1]).orderBy(order)
    passed = heads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.last(F.when(F.col("size") == k, F.col("f")), ignorenulls=True).over(passed) for k in range(2, longest)]
    follows = (F.lead("size").over(heads) == F.col("size") + 1) & (F.lead("f").over(heads) == F.col("f"))
    return phrases.withColumns({part: F.array(*counts).cast("array<long>"), replaced: F.coalesce(follows, F.lit(False))})


def find_collocations(
    docs: DataFrame,
    least: int = 100,
    longest: int = 5,
    first: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``first`` phrases of each language by how much their parts attract each other.

    Texts are lower-cased (A-Z), and phrases do not reach over ``.,;:!?`` or line ends. A
    phrase of 2 to ``longest`` words with ``a`` occurrences, ``least`` or more, is cut in
    two where that gives the lowest score ``floor(1000 * a * n / (l * r))``: ``l`` and ``r``
    are the occurrences of both parts, ``n`` those of all words of the language. Phrases
    that only ever occur inside one longer phrase are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``, ranked by score, then occurrences, then phrase in byte order. A null
    language is ``und``; null and empty texts have no phrases, repeated rows count each,
    and an empty table gives no rows. A text is read whole, by one task, however long. Other columns
    are ignored.
    """
    checkpoint_root(docs.sparkSession)  # sets the shared folder up
    counted = count_phrases(docs, least, longest, id_col, text_col, lang_col).checkpoint()
    words = F.split("phrase", " ")
    sized = counted.where("phrase <> ''").withColumns({"words": words, "size": F.size(words)})
    single = sized.where("size = 1").select("lang", F.col("phrase").alias("word"), F.col("f").alias("alone"))
    phrases = sized.where("size > 1").withColumn("backwards", F.reverse("words"))
    phrases = _pass_in_order(phrases, "words", longest, "begins", "continued")
    phrases = _pass_in_order(phrases, "backwards", longest, "ends", "preceded").where("not continued and not preceded")
    for order, alone in (("words", "head"), ("backwards", "tail")):
        own = single.select("lang", F.col("word").alias(alone + "_word"), F.col("alone").alias(alone))
        phrases = phrases.withColumn(alone + "_word", F.col(order)[0]).join(own.hint("merge"), ["lang", alone + "_word"])
    phrases = phrases.join(counted.where("phrase = ''").select("lang", F.col("f").alias("n")), "lang")

    # Products of two counts need more than 64 bits: exact decimals, divided without rounding.
    cuts = F.expr("""
        array_min(transform(sequence(1, size - 1), k -> struct(
            1000BD * (cast(f as decimal(17, 0)) * cast(n as decimal(17, 0)))
                div (cast(if(k = 1, head, begins[k - 2]) as decimal(17, 0)) * cast(if(k = size - 1, tail, ends[size - k - 2]) as decimal(17, 0))) as score,
            k,
            if(k = 1, head, begins[k - 2]) as l,
            if(k = size - 1, tail, ends[size - k - 2]) as r)))
    """)
    scored = phrases.select("lang", "phrase", F.col("f").alias("a"), "n", cuts.alias("cut")).select(
        "lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = first_k_per_group(scored.withColumnRenamed("n", "words"), ["lang"], order, first)
    return ranked.select("lang", F.col("n").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
