"""Removing lines that repeat, exactly or nearly, anywhere in a table of documents.

Lines are compared in lower case without punctuation. Two lines are linked if their edit similarity,
in words, is at least ``MIN_SIMILARITY``; in scripts without spaces every character is a word.

Similar lines are found by SimHash fingerprints cut into blocks. In a plain fingerprint every word
votes on every bit, so one changed word of twenty flips six bits of 64, and hardly a block stays as
it was. Here the hashes of a line's words form a ring that is cut into segments, and each segment has a
fingerprint of its own: the first three hashes from its start on vote on its 64 bits. A changed word
touches a few segments at most, and by the pigeonhole principle the others stay equal. Longer lines have
more segments, and every segment is a block, however many there are. Cuts for few segments are also cuts for
many, so lines of different lengths meet. Digits count as equal there, so lines that differ in numbers
meet too. At least nine in ten pairs of lines with a similarity of 0.9 are found, whatever their length,
and fewer of those below.

Lines meet in buckets, one per block. Each line is first compared with the two lines of its bucket that
have the least and the greatest hash, which connects most similar lines at twice a bucket's lines.
Then all pairs of a bucket that are not connected yet are compared, but for those that can't be similar
because they share none of their rarest words, or differ in too many bits of a small sketch of all words. So any two similar lines that share a bucket are
connected, however crowded it is. Of every connected group of lines, only the first occurrence stays.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import broadcast_if_small, packed, replaced_text
from keelson.operators.components import connected_components
from keelson.session import stage_table

MIN_SIMILARITY = 0.8
#: A line with fewer words can't change one and stay similar; it is matched exactly only.
MIN_WORDS = 5
#: Words whose hashes make a fingerprint. Words of up to three letters, such as "the", are left out if at
#: least ``ENOUGH`` others are left, as lines share them by chance.
BLOCK_WORDS, SHORT_LETTERS, ENOUGH = 3, 3, 12
#: Lines of fewer different words than ``FEW`` have up to 16 segments, those below ``MANY`` have four, and
#: each doubling of the words doubles them.
FEW, MANY = 16, 60
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
#: Single characters are looked up in one table, which takes half the time of ranges.
PUNCTUATION = "[" + "".join(f"\\{c}" for c in string.punctuation) + "".join(map(chr, range(0xA1, 0xC0))) + "\u2010-\u205e\u3001-\u303f]+"
#: The first of 917,504 characters that stand for words when lines are compared; all have five hex digits.
_FIRST_SIGN, _SIGNS = 0x20000, 0xE0000
#: Frequent words that are told apart by how frequent they are, and the first character for them.
_FREQUENT, _FIRST_FREQUENT = 10_000, 0x100000
#: Lines that one task compares with all others of a crowded bucket.
_CHUNK = 1000


def _lines(docs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """``doc_id, row, position, line_key, line`` of every line that holds more than spaces.

    A line of punctuation only keeps it. With ``places`` (``row, position``), only the lines there are read.
    """
    hashed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    lines = hashed.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("position", "raw"))
    if places is not None:
        lines = lines.join(places, ["row", "position"])
    trimmed = lines.withColumn("raw", F.btrim("raw", F.lit(" \t\r\f\x0b"))).where("raw <> ''").withColumn("raw", F.lower("raw"))
    bare = trimmed.withColumn("line", F.btrim(F.regexp_replace("raw", PUNCTUATION, "")))
    bare = bare.withColumn("line", F.when(F.col("line") == "", F.col("raw")).otherwise(F.col("line")))
    return bare.select("doc_id", "row", "position", F.xxhash64("line").alias("line_key"), "line")


def _words(line: Column) -> Column:
    # Most lines are all ASCII, which is seen faster than by the pattern.
    spaced = F.when((F.octet_length(line) > F.length(line)) & line.rlike(UNSPACED), F.regexp_replace(line, f"({UNSPACED})", " $1 ")).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def _simhash(hashes: list[Column]) -> Column:
    """64 bits, each set if it is set in more than half of three ``hashes``."""
    return reduce(Column.bitwiseOR, [a.bitwiseAND(b) for a, b in combinations(hashes, 2)])


def _blocks(lines: DataFrame) -> DataFrame:
    """``bucket, line_key``, where each line meets others, and the other columns of ``lines`` but for ``line``.

    Every line has a row at least, with a null ``bucket`` if it meets no others. The other columns are null
    in all rows of a line but its first.
    """
    own = [c for c in lines.columns if c != "line"]
    # A column of its own, or every use of it below would replace the digits again.
    numbered = lines.select(*own, F.regexp_replace("line", "[0-9]+", "0").alias("line"))
    words = numbered.select(*own, _words(F.col("line")).alias("words"))
    words = words.withColumn("long", F.filter("words", lambda w: F.length(w) > SHORT_LETTERS))
    voters = F.when(F.size("long") >= ENOUGH, F.col("long")).otherwise(F.when(F.size("words") >= MIN_WORDS, F.col("words")))
    hashes = words.select(*own, F.sort_array(F.array_distinct(F.transform(voters, lambda w: F.xxhash64(w)))).alias("hashes"))
    n = F.size("hashes")
    bits = F.when(n < FEW, 4).when(n < MANY, 2).otherwise(F.floor(F.log2(n / MANY)) + 3).cast("int")
    # An outer explode, as the other one would compute the hashes twice to leave out empty arrays.
    each = hashes.select(*own, "hashes", bits.alias("bits"), F.posexplode_outer("hashes").alias("i", "hash"))
    before = F.get("hashes", F.col("i") - 1).bitwiseXOR(F.col("hash"))
    starts = each.where((F.coalesce("i", F.lit(0)) == 0) | (F.call_function("shiftrightunsigned", before, 64 - F.col("bits")) != 0))
    votes = [F.get("hashes", (F.col("i") + k) % n) for k in range(BLOCK_WORDS)]
    places = [F.when(F.coalesce("i", F.lit(0)) == 0, F.col(c)).alias(c) for c in own if c != "line_key"]
    return starts.select(F.when(n >= BLOCK_WORDS, _simhash(votes)).alias("bucket"), "line_key", *places)


def _buckets(lines: DataFrame) -> DataFrame:
    """``bucket, line_key``: where each line meets others."""
    return _blocks(lines).where("bucket IS NOT NULL").select("bucket", "line_key")


def _line_signs(lines: DataFrame) -> DataFrame:
    """``line_key, signs, n, parities``: one character per word, so that edits count words, and their number.

    ``parities`` are 256 bits. Every word flips one of them, so an edit changes two at most.
    """
    words = lines.select("line_key", F.transform(_words(F.col("line")), lambda w: F.pmod(F.xxhash64(w), F.lit(_SIGNS))).alias("words"))
    words = words.groupBy("line_key").agg(F.min("words").alias("words"))
    text = F.decode(F.unhex(F.array_join(F.transform("words", lambda w: F.concat(F.lit("000"), F.hex(w + _FIRST_SIGN))), "")), "UTF-32")
    flip = lambda k: lambda bits, w: F.when(w.bitwiseAND(F.lit(3)) == k, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(w, 2).cast("int")))).otherwise(bits)
    parities = F.array(*[F.aggregate("words", F.lit(0).cast("long"), flip(k)) for k in range(4)])
    return stage_table(words.select("line_key", text.alias("signs"), F.size("words").alias("n"), parities.alias("parities")), "line-signs")


def _allowed_edits(words: Column, min_similarity: float) -> Column:
    return F.floor((1 - min_similarity) * words + 1e-9).cast("int")


def _similar(one: str, other: str, min_similarity: float) -> Column:
    allowed = _allowed_edits(F.greatest(F.length(one), F.length(other)), min_similarity)
    # Given a limit, the distance is -1 beyond it, and most of the comparison is spared.
    return F.call_function("levenshtein", F.col(one), F.col(other), allowed) >= 0


def _may_be_similar(min_similarity: float) -> Column:
    """Whether lines with ``na, pa`` and ``nb, pb`` as ``n, parities`` differ in no more bits than similar ones can."""
    flipped = sum((F.bit_count(F.get("pa", k).bitwiseXOR(F.get("pb", k))) for k in range(4)), F.lit(0))
    return flipped <= 2 * _allowed_edits(F.greatest("na", "nb"), min_similarity)


def _rarest_signs(members: DataFrame, min_similarity: float) -> Column | None:
    """The signs of a line of which every similar line shares one; None if there are no ``members``.

    Lines with at most ``d`` edits lack at most ``d`` of each other's words. If words have one order for all
    lines, the first ``d + 1`` of both share one, and with rare words first few other lines do.
    """
    counts = members.select(F.explode(F.split("signs", "")).alias("sign")).groupBy("sign").count()
    frequent = "".join(r["sign"] for r in counts.orderBy(F.desc("count"), "sign").limit(_FREQUENT).collect())
    if not frequent:
        return None
    last = "".join(chr(_FIRST_FREQUENT + _FREQUENT - i) for i in range(len(frequent)))
    ranked = F.array_sort(F.split(F.translate("signs", frequent, last), ""))
    return F.array_distinct(F.slice(ranked, 1, _allowed_edits(F.length("signs"), min_similarity) + 1))


def _links_between_groups(members: DataFrame, groups: DataFrame, signs: DataFrame, min_similarity: float) -> DataFrame:
    """``a, b``: groups with similar lines among those of a bucket (``bucket, line_key``).

    ``groups`` (``line_key, component``) tells what is connected already; other lines are groups of
    their own. Within a bucket, lines outside its largest group are compared with those of all other groups.
    """
    group = F.coalesce("component", "line_key").alias("group")
    grouped = stage_table(members.join(groups, "line_key", "left").select("bucket", "line_key", group), "grouped-lines")
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b")
    apart = stage_table(grouped.join(mixed.select("bucket"), "bucket").join(signs, "line_key"), "unconnected-lines")
    rarest = _rarest_signs(apart, min_similarity)
    if rarest is None:
        return apart.select(F.col("group").alias("a"), F.col("group").alias("b"))
    keyed = apart.select(F.explode(rarest).alias("sign"), "bucket", "line_key", "group", "n", "parities")
    keyed = stage_table(keyed.withColumn("key", F.xxhash64("bucket", "sign")).drop("bucket", "sign"), "keyed-lines")
    sizes = keyed.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    crowd = largest.where("groups > 1").select("key", "largest", F.ceil((F.col("n") / _CHUNK)).alias("chunks"))
    found = keyed.join(crowd, "key")
    ones = found.where("group <> largest").select(
        "key", F.expr("pmod(line_key, chunks)").alias("chunk"), F.col("line_key").alias("one"), F.col("group").alias("a"),
        F.col("n").alias("na"), F.col("parities").alias("pa"),
    )
    others = found.select(
        "key", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"), F.col("line_key").alias("other"),
        F.col("group").alias("b"), F.col("n").alias("nb"), F.col("parities").alias("pb"), (F.col("group") == F.col("largest")).alias("in_largest"),
    )
    pairs = ones.join(others, ["key", "chunk"]).where("a <> b AND (in_largest OR one < other)")
    close = stage_table(pairs.where(_may_be_similar(min_similarity)).select("one", "other", "a", "b").distinct(), "close-lines")
    text = lambda end, name: signs.select(F.col("line_key").alias(end), F.col("signs").alias(name))
    both = close.join(text("one", "ta"), "one").join(text("other", "tb"), "other")
    return both.where(_similar("ta", "tb", min_similarity)).select("a", "b").distinct()


def link_lines(lines: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``line_key, component`` of the lines (``line_key, line``) that are linked with another line."""
    blocks = stage_table(_blocks(lines), "line-blocks")
    return _link_blocks(blocks, lambda keys: lines.join(broadcast_if_small(keys, 1), "line_key"), min_similarity)


def _link_blocks(blocks: DataFrame, read_lines: Callable[[DataFrame], DataFrame], min_similarity: float) -> DataFrame:
    """:func:`link_lines` from the lines' staged ``blocks``; ``read_lines`` finds the lines of a table of keys."""
    buckets = blocks.where("bucket IS NOT NULL").select("bucket", "line_key")
    ends = buckets.groupBy("bucket").agg(F.min("line_key").alias("least"), F.max("line_key").alias("greatest"))
    shared = broadcast_if_small(stage_table(ends.where("least <> greatest"), "shared-buckets"), 3)
    between = buckets.join(shared, "bucket").where("line_key <> least AND line_key <> greatest").distinct()
    between = stage_table(between, "lines-between")
    met = between.select("line_key", F.explode(F.array("least", "greatest")).alias("other"))
    met = met.union(shared.select("least", "greatest"))
    pairs = met.select(F.least("line_key", "other").alias("a"), F.greatest("line_key", "other").alias("b"))
    pairs = stage_table(pairs.distinct(), "line-pairs")
    paired = stage_table(pairs.select("a").union(pairs.select("b")).distinct().toDF("line_key"), "paired-lines")
    signs = _line_signs(read_lines(paired))
    text = lambda end: signs.select(F.col("line_key").alias(end), F.col("signs").alias(f"t{end}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b")
    links = both.where(_similar("ta", "tb", min_similarity)).select("a", "b")
    groups = stage_table(connected_components(links, "a", "b").withColumnRenamed("node", "line_key"), "line-groups")
    more = _links_between_groups(between.select("bucket", "line_key"), groups, signs, min_similarity)
    merged = stage_table(connected_components(more, "a", "b").toDF("old", "new"), "merged-groups")
    moved = groups.join(merged, F.col("component") == F.col("old"), "left").select("line_key", F.coalesce("new", "component").alias("component"))
    single = merged.join(groups, F.col("old") == F.col("line_key"), "left_anti")
    return moved.union(single)


def repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``row, n_removed, masks``: the lines to remove from each document that has any.

    The first occurrence, by ``doc_id`` and position, stays; ``row`` is the hash of ``doc_id``
    and text. Rows equal in both count as one document. Bit ``i % 64`` of ``masks[i / 64]``
    tells whether line ``i`` goes.
    """
    blocks = stage_table(_blocks(_lines(docs)), "line-blocks")
    places = blocks.where("row IS NOT NULL").select("doc_id", "row", "position", "line_key")

    def read_lines(keys: DataFrame) -> DataFrame:
        found = places.join(broadcast_if_small(keys, 1), "line_key").groupBy("line_key").agg(F.min(F.struct("row", "position")).alias("place"))
        return _lines(docs, broadcast_if_small(stage_table(found.select("place.*"), "compared-places"), 2))

    groups = _link_blocks(blocks, read_lines, min_similarity)
    grouped = places.join(groups, "line_key", "left").withColumn("line_group", F.coalesce("component", "line_key"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "position")
    firsts = grouped.groupBy("line_group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = grouped.join(firsts, "line_group").where(~place.eqNullSafe(F.col("first")))
    words = gone.select("row", F.expr("position div 64").cast("int").alias("word"), F.expr("position % 64").alias("bit"))
    masks = words.groupBy("row", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    by_word = masks.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("masks"),
        F.sum(F.bit_count("mask")).alias("n_removed"),
        F.max("word").alias("last"),
    )
    dense = F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(F.try_element_at("masks", i), F.lit(0).cast("long")))
    return by_word.select("row", "n_removed", dense.alias("masks"))


def mark_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Struct ``doc`` of each row of ``docs``, its text without repeated lines as ``cleaned``, and
    ``n_lines`` and ``n_removed``."""
    gone = broadcast_if_small(stage_table(repeated_lines(docs, min_similarity), "repeated-lines"), F.size("masks") + 4)
    joined = docs.select(packed(docs), F.xxhash64("doc_id", "text").alias("row")).join(gone, "row", "left")
    lines = F.split("doc.text", "\n")
    stays = lambda _, i: F.getbit(F.coalesce(F.get("masks", F.shiftright(i, 6)), F.lit(0).cast("long")), i % 64) == 0
    text = F.when(F.col("masks").isNull(), F.col("doc.text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return joined.select(
        "doc", text.alias("cleaned"), F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with each repeated line left in one place.

    Every row stays, in the same columns; a text may end up empty, a null text stays null, and
    lines of spaces only stay.
    """
    return mark_repeated_lines(docs, min_similarity).select(*replaced_text(docs, "cleaned"))
