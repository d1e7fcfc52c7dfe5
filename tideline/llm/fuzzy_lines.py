"""Removal of lines that repeat, word for word or nearly, anywhere in the corpus.

A line is the set of its character shingles, one from every character on. The hashes of that set
are cut into equal ranges; the smallest hashes of a few neighbouring ranges are a band, and lines
that share a band are candidates. Candidates are confirmed by their exact Jaccard similarity, joined into
components, and one line of each component stays: the one that comes first by document and place.

All of it is DataFrame work. Each different line is signed once, as one group of exploded shingles.
Sets are never written or moved: bands are slim, equal lines are one node, and only the texts of
candidates meet. All lines of a band that are not yet joined are compared, in large bands by maps of
their shingles first, which rule out most pairs and no similar one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import components
from tideline.llm.scratch import Scratch

#: Characters of a shingle.
SHINGLE = 5
#: Bands of a line, and ranges of hashes in each. They miss three pairs in 200 at a similarity of just 0.8.
BANDS, RANGES = 8, 4
#: Most lines of a band whose pairs are picked by the lines' bits alone; larger bands have too many for that.
CROWD = 16
#: Words of 64 bits in the map of a line of a larger band.
WORDS = 16
#: Bits of the map that picks the lines and bands that are needed: one megabyte.
BITS = 1 << 23
#: A letter of a script that puts no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(line: Column) -> Column:
    """The line's shingles, letters in lower case. A shorter line is one shingle."""
    return F.when(F.length(line) <= SHINGLE, F.array(F.lower(line))).otherwise(
        F.regexp_extract_all(F.lower(line), F.lit(f"(?s)(?=(.{{{SHINGLE}}})).")))


def _signatures(lines: DataFrame) -> DataFrame:
    """Rows (node, line) to (node, bits, bands): two bits of the smallest hash in each range, and the bands.

    The rows lie by node already, so the shingles are grouped where they are. Exploded, they are hashed
    in compiled code; a function over an array takes about ten times as long."""
    # At four bytes a character, a shingle is cut out without counting characters from the line's start.
    wide = lines.select("node", F.encode(F.lower("line"), "UTF-32").alias("wide"))
    starts = F.sequence(F.lit(0), F.greatest(F.length("wide") / 4 - SHINGLE, F.lit(0)).cast("int"))
    hashes = wide.select("node", "wide", F.explode(starts).alias("i")).select("node", F.xxhash64(F.substring("wide", F.col("i") * 4 + 1, F.lit(4 * SHINGLE))).alias("hash"))
    count = BANDS * RANGES
    part = F.pmod("hash", F.lit(count))
    least = hashes.withColumn("part", part).groupBy("node").agg(
        F.count(F.lit(1)).alias("size"), *[F.min(F.when(F.col("part") == i, F.col("hash"))).alias(f"h{i}") for i in range(count)])
    two = lambda i: F.shiftleft(F.coalesce(F.shiftright(f"h{i}", 40).bitwiseAND(F.lit(3)), F.lit(0)).cast("long"), 2 * i)
    bits = two(0)
    for i in range(1, count):
        bits = bits.bitwiseOR(two(i))

    def band(i: int) -> Column:
        own = [F.col(f"h{j}") for j in range(i * RANGES, (i + 1) * RANGES)]
        filled = sum((x.isNotNull().cast("int") for x in own[1:]), own[0].isNotNull().cast("int"))
        # A single shingle says little, but very short lines have no more.
        return F.when((filled > 1) | ((filled == 1) & (F.col("size") < 2 * BANDS)), F.xxhash64(F.lit(i), *own))

    return least.select("node", bits.alias("bits"), F.array_compact(F.array(*[band(i) for i in range(BANDS)])).alias("bands"))


def _long(line: Column, min_words: int) -> Column:
    """Whether a line has ``min_words`` words, or as much text without spaces: two letters a word in
    scripts that have none, else eight characters."""
    return (line.rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S") | line.rlike(rf"^\s*+(?:\S\s*+){{{8 * min_words}}}")
            | line.rlike(rf"^[^{UNSPACED}]*+(?:[{UNSPACED}][^{UNSPACED}]*+){{{2 * min_words}}}"))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, key, place, line) of every line."""
    return docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, F.lit(0), text).alias("key"), F.posexplode(F.split(text, "\n")).alias("place", "line"))


def _alike(n: Column, m: Column, percent: int) -> Column:
    """Whether sets with these bits can share ``percent`` % of their union. Three in four ranges whose
    smallest hash isn't shared differ; the bound lies 3.5 standard deviations above that."""
    count = BANDS * RANGES
    differ = (1 - percent / 100) * 3 / 4
    most = count * differ + 3.5 * (count * differ * (1 - differ)) ** 0.5
    either = n.bitwiseXOR(m)
    return F.bit_count(either.bitwiseOR(F.shiftright(either, 1)).bitwiseAND(F.lit(0x5555555555555555))) <= most


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of lines whose sets share ``percent`` % of their union."""
    one = texts.select(F.col("node").alias("a"), F.col("line").alias("x"))
    two = texts.select(F.col("node").alias("b"), F.col("line").alias("y"))
    near = _with(F.struct(_shingles(F.col("x")).alias("x"), _shingles(F.col("y")).alias("y")),
                 lambda s: 100 * F.size(F.array_intersect(s["x"], s["y"])) >= percent * F.size(F.array_union(s["x"], s["y"])))
    return pairs.join(one, "a").join(two, "b").filter(near).select("a", "b")


def _among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose key is wanted, and a few others. A bitmap, one row for each 64 bits of a fixed
    number, leaves out most others before any row moves."""
    bit = F.pmod(key, F.lit(BITS))
    word = F.floor(bit / 64)
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("_bits"))
    hit = F.call_function("shiftright", F.col("_bits"), (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word").filter(hit).select(rows.columns)


def _mixed(members: DataFrame) -> DataFrame:
    """Members (band, node, bits, component) of bands with several components, with the largest one
    as ``main`` and the band's number of ``lines``."""
    parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("band").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.sum("size").alias("lines"), F.count(F.lit(1)).alias("parts"))
    return members.join(main.filter("parts > 1").drop("parts"), "band")


def _maps(texts: DataFrame) -> DataFrame:
    """(node, size, w0, w1, ...): how many shingles a line has, and a map with a bit set where an odd number of them fall."""
    each = texts.select("node", F.explode(F.array_distinct(_shingles(F.col("line")))).alias("shingle")).select("node", F.xxhash64("shingle").alias("hash"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("hash", 58).bitwiseAND(F.lit(63)).cast("int"))
    words = [F.coalesce(F.bit_xor(F.when(F.pmod("hash", F.lit(WORDS)) == i, bit)), F.lit(0).cast("long")).alias(f"w{i}") for i in range(WORDS)]
    return each.groupBy("node").agg(F.count(F.lit(1)).alias("size"), *words)


def _near(percent: int) -> Column:
    """Whether a line and the ``other`` can share ``percent`` % of their union. Each bit in which their maps
    differ stands for at least one shingle that only one of them has, so no similar pair is left out."""
    differ = F.lit(0)
    for i in range(WORDS):
        differ = differ + F.bit_count(F.col(f"w{i}").bitwiseXOR(F.col(f"other.w{i}")))
    return (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other.size"))


def _across(mixed: DataFrame, near: Column) -> DataFrame:
    """All pairs of lines of a band that lie in different components and can be similar."""
    others = mixed.select("band", F.struct(*[c for c in mixed.columns if c not in ("band", "main", "lines")]).alias("other"))
    return (mixed.filter("component != main").join(others, "band").filter((F.col("component") != F.col("other.component")) & near)
            .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")))


def repeated_lines(docs: DataFrame, doc_id: str, text: str, min_words: int, percent: int) -> DataFrame:
    """(key, place) of every line that repeats an earlier one. ``key`` is a hash of doc_id and text."""
    scratch = Scratch(docs.sparkSession, "lines")
    node = F.xxhash64("line").alias("node")
    found = _lines(docs, doc_id, text).filter(_long(F.col("line"), min_words))
    signed = scratch.table(_signatures(found.select(node, "line").groupBy("node").agg(F.first("line").alias("line"))))
    member = signed.select("node", "bits", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    slim = scratch.table(_among(member, shared, "band"))
    scratch.drop(signed)
    heads = slim.groupBy("band").agg(F.min(F.struct("node", "bits")).alias("first"), F.count(F.lit(1)).alias("lines")).filter("lines > 1").drop("lines")
    member = slim.join(heads, "band")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = scratch.table(nodes.distinct())
        texts = scratch.table(_among(_lines(docs, doc_id, text).select(node, "line"), wanted, "node").join(wanted, "node").dropDuplicates(["node"]))
        scratch.drop(wanted)
        return texts

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = scratch.table(pairs.distinct())
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        links = scratch.table(_confirmed(pairs, texts, percent))
        scratch.drop(pairs, texts)
        return links

    # Each line meets the first one of its band first: that joins most of a group by a star, not by all its pairs.
    links = confirmed(member.filter((F.col("node") != F.col("first.node")) & _alike(F.col("bits"), F.col("first.bits"), percent))
                      .select(F.col("first.node").alias("a"), F.col("node").alias("b")))

    # Where a band still holds several components, their lines meet.
    joined = scratch.table(member.select("band", "node", "bits").join(components(links).withColumnRenamed("id", "node"), "node", "left")
                           .withColumn("component", F.coalesce("component", "node")))
    scratch.drop(slim)
    mixed = scratch.table(_mixed(joined))
    scratch.drop(joined)
    crowds = mixed.filter(F.col("lines") > CROWD)
    texts = texts_of(crowds.select("node"))
    maps = scratch.table(_maps(texts))
    pairs = _across(mixed.filter(F.col("lines") <= CROWD), _alike(F.col("bits"), F.col("other.bits"), percent)).union(_across(crowds.drop("bits").join(maps, "node"), _near(percent)))
    groups = components(scratch.table(links.union(confirmed(pairs))))
    scratch.drop(mixed, texts, maps)

    lines = scratch.table(found.select("id", "key", "place", node))
    place = F.struct("id", "key", "place")
    firsts = lines.groupBy("node").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = (firsts.join(groups.withColumnRenamed("id", "node"), "node", "left").filter("n > 1 or component is not null")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = scratch.table(firsts)
    stays = firsts.groupBy("component").agg(F.min("first").alias("stays"))
    return (lines.select("id", "key", "place", "node").join(firsts.join(stays, "component").select("node", "stays"), "node")
            .filter(~place.eqNullSafe(F.col("stays"))).select("key", "place"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without the lines that repeat an earlier line; adds ``n_dropped_lines``.

    Lines of fewer than ``min_words`` words always stay, unless they are as long without spaces. "Earlier" is by doc_id, then by place
    in the text. A document whose text is nothing but repeated lines gets an empty text. Null
    texts stay null; rows that are wholly alike keep the same lines. A column called
    n_dropped_lines is replaced.
    """
    gone = (repeated_lines(docs, doc_id, text, min_words, percent).groupBy("key").agg(F.collect_set("place").alias("_gone"))
            .withColumnRenamed("key", "_key"))
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i))
    joined = docs.drop("n_dropped_lines").withColumn("_key", F.xxhash64(doc_id, F.lit(0), text)).join(gone, "_key", "left")
    return (joined.withColumn("n_dropped_lines", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).drop("_key", "_gone"))
