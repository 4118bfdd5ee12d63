"""Remove lines that repeat, exactly or nearly, within and across documents.

Lines are compared in lower case. Equal lines of any length are copies; only blank
lines always stay. Lines of MIN_WORDS words or more are also linked to those within
an edit distance, in words, of a tenth of the longer one, or of one word if that is
more. Of each connected group only the first occurrence, by doc_id and line number,
stays. A character of a script written without spaces counts as a word.

Candidates are lines with a common part that the edits left alone:

- Where one edit is allowed, lines equal but for one of QUARTERS stretches, in which the
  edit lies. This finds all.
- Where more are allowed, lines with one of PASSAGES short passages in common. They begin
  before the words with the smallest codes, so near copies choose the same ones, and a
  tenth of the words changed leaves most of them whole. This can miss a few of the pairs
  with the most edits. Passages of one word repeated are in too many lines to tell copies
  by and are not used.

Words are only kept for candidates; all other lines are known by hashes.

A null text stays null. A document that loses every line stays with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.components import connect
from kirana.operators.lines import BROADCAST_IDS
from kirana.session import materialize
from kirana.sources.tables import read_table

MIN_WORDS = 5
QUARTERS = 4
PASSAGES = 6
#: Copies of a line beyond which only the first is searched for parts; such lines are few enough to broadcast.
COMMON = 1000
#: Only letters from Thai on are looked up by script, which takes long.
UNSPACED = (
    r"([\x{E00}-\x{10FFFF}&&"
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"
)
#: Lines that all lines with the same part are compared with before the rest meets in pairs.
LEADERS = 4
#: Bounds between the ranges of word codes that have a column of 64 bits each.
BOUNDS = [-(1 << 30), 0, 1 << 30]
ODD = [f"odd{i}" for i in range(len(BOUNDS) + 1)]


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line number and content of all lines that are not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "content"))
    return lines.filter(F.col("content").rlike(r"\S"))


def word_codes(content: str) -> Column:
    """A code for each word of a line."""
    spaced = F.regexp_replace(content, UNSPACED, " $1 ")
    spaced = F.when(F.octet_length(content) > F.length(content), spaced).otherwise(F.col(content))
    return F.transform(F.array_remove(F.split(spaced, " "), ""), lambda word: F.hash(word))


def common_parts(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """part, key and size of the lines for each part that a near copy may have too."""
    common = distinct.filter(F.col("n") > COMMON).select("key", "first")
    lines = split_lines(docs).withColumn("key", F.xxhash64("content")).join(F.broadcast(common), "key", "left")
    lines = lines.filter(F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "line")))
    lines = lines.select("key", word_codes("content").alias("codes")).withColumn("size", F.size("codes"))
    # Lines of 18 and 19 words may be near copies of lines that are allowed two edits. The ends of a ring meet.
    chosen = f"if(size >= 18, slice(array_distinct(sort_array(codes)), 1, {PASSAGES}), null)"
    ring = "if(size >= 18, concat(slice(codes, -1, 1), codes, slice(codes, 1, 2)), null)"
    lines = lines.withColumns({"chosen": F.expr(chosen), "ring": F.expr(ring)})
    # Numbers from 0 are passages, those below stretches, each for lines of n words and of n - 1. One row for each keeps
    # the generated code short enough to be compiled.
    number = f"sequence(if(size < 20, {-2 * QUARTERS}, 0), if(size(chosen) > 1, size(chosen) - 1, -1))"
    lines = lines.select("key", "size", "codes", "ring", "chosen", F.explode(F.expr(f"if(size >= {MIN_WORDS}, {number}, null)")).alias("i"))
    lines = lines.withColumns({
        "at": F.expr("if(i >= 0, int(array_position(codes, get(chosen, i))), null)"),
        "n": F.expr("size - pmod(i, 2)"),
        "q": F.expr(f"int((i + {2 * QUARTERS}) div 2)"),
    })
    passage = "xxhash64(slice(ring, at, 4))"
    before, after = f"int(n * q div {QUARTERS})", f"int(size - n + n * (q + 1) div {QUARTERS})"
    stretch = f"xxhash64(q, n, slice(codes, 1, {before}), slice(codes, {after} + 1, size))"
    return lines.select(F.expr(f"if(i >= 0, {passage}, {stretch})").alias("part"), "key", "size")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """key, `content`, one character for each word, and `odd` of the lines at `places`.

    `odd` has a bit for each of 256 classes of words, set if the line has an odd number
    of them. An edit changes two bits at most.
    """
    lines, few = split_lines(docs), places.count() <= BROADCAST_IDS
    if few:
        lines = lines.join(F.broadcast(places), ["doc_id", "line"], "left_semi")
    coded = lines.select("doc_id", "line", F.xxhash64("content").alias("key"), word_codes("content").alias("codes"))
    if not few:
        coded = coded.join(places, ["doc_id", "line"], "left_semi")
    # So the edit distance counts words, and long lines stay cheap. The characters are those from 1000 to BFFF.
    letters = "array_join(transform(codes, code -> hex(4096 + pmod(code, 45056))), '')"
    content = F.decode(F.unhex(F.expr(letters)), "UTF-16BE").alias("content")
    # In order, so each range of codes is one run between its bounds.
    bounds = F.array(*map(F.lit, BOUNDS))
    coded = coded.select("key", content, F.sort_array(F.concat("codes", bounds)).alias("codes"))
    ends = ["0", *(f"int(array_position(codes, {bound}))" for bound in BOUNDS), "size(codes) + 1"]
    odd = [
        F.expr(f"aggregate(slice(codes, {a} + 1, {b} - {a} - 1), 0L, (bits, code) -> bits ^ shiftleft(1L, code))").alias(name)
        for name, a, b in zip(ODD, ends, ends[1:], strict=False)
    ]
    return materialize(coded.select("key", "content", *odd))


def _near(one: str, other: str) -> str:
    """Whether two lines are near copies, by their `content`."""
    most = f"greatest(1, int(greatest(length({one}), length({other})) div 10))"
    return f"levenshtein({one}, {other}, {most}) >= 0"


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of keys whose lines are near copies."""
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("content").alias("one")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("content").alias("other")), "b"
    )
    return both.filter(_near("one", "other")).select("a", "b")


def _maybe_near(one: str, other: str) -> str:
    """Whether two lines can be near copies, by their sizes and odd classes of words; true for all that are."""
    most = f"greatest(1, greatest({one}.size, {other}.size) div 10)"
    differ = " + ".join(f"bit_count({one}.{odd} ^ {other}.{odd})" for odd in ODD)
    # A changed word changes two bits and no size; one added or left out changes one bit and the size.
    more = f"abs({one}.size - {other}.size)"
    return f"{more} <= {most} and {differ} + {more} <= 2 * {most}"


def connected_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """id and component of the keys of lines that are nearly equal to others, over any number of steps.

    Lines that share a part are first compared with LEADERS of them, drawn anew for each
    part, which connects most copies. Then only lines outside the most common component
    of their part meet the others, so a large group never meets itself. These lines bring
    their texts along, so only links leave the comparison, not every pair with nearly the
    same words.
    """
    in_part = Window.partitionBy("part")
    parts = common_parts(docs, distinct).repartition("part")
    parts = parts.withColumns({"least": F.min("key").over(in_part), "most": F.max("key").over(in_part)})
    shared = materialize(parts.filter("least < most").select("part", "key", "size").distinct())
    places = distinct.join(shared.select("key").distinct(), "key", "left_semi").select("first.*")
    texts = _texts(docs, materialize(places))

    line = F.struct("key", "size", *ODD).alias("l")
    members = materialize(shared.join(texts.drop("content"), "key").select("part", line))
    whole = in_part.orderBy(F.xxhash64("part", "l.key")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leaders = F.array(*(F.nth_value("l", i + 1).over(whole) for i in range(LEADERS)))
    pair = F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b")
    led = members.withColumn("leaders", leaders).select("l", F.explode("leaders").alias("r"))
    led = led.filter("l.key <> r.key").filter(_maybe_near("l", "r")).select(*pair).distinct()
    groups = connect(_confirmed(led, texts))

    members = members.withColumn("id", F.col("l.key")).join(groups, "id", "left")
    members = members.select("part", "l", F.coalesce("component", "id").alias("component"))
    sizes = members.groupBy("part", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("part").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n"))
    members = materialize(members.join(main.filter("n > 1").drop("n"), "part"))
    others = members.filter("component <> main").select("part", "l", F.col("component").alias("own"))
    others = others.join(texts.select(F.col("key").alias("a"), F.col("content").alias("one")), F.col("l.key") == F.col("a"))
    met = members.select("part", F.col("l").alias("r"), "component", "main")
    met = met.join(texts.select(F.col("key").alias("b"), F.col("content").alias("other")), F.col("r.key") == F.col("b"))
    apart = f"own <> component and (component = main or l.key < r.key) and {_maybe_near('l', 'r')} and {_near('one', 'other')}"
    links = others.join(met, "part").filter(apart).select("a", "b")
    return connect(links.union(groups.select("id", "component")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and `repeats`, the numbers of its lines that occur earlier."""
    lines = materialize(split_lines(docs).select("doc_id", "line", F.xxhash64("content").alias("key")))
    place = F.struct("doc_id", "line")
    distinct = materialize(lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    groups = connected_lines(docs, distinct)
    grouped = distinct.join(groups, distinct["key"] == groups["id"], "left").select(
        "key", "first", "n", F.coalesce("component", "key").alias("component")
    )
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).filter("all > 1")
    repeated = grouped.join(kept, "component").select("key", "kept")
    return (
        lines.select("doc_id", "line", "key")
        .join(repeated, "key")
        .filter(place != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("repeats"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeated lines taken out of `text`, and their numbers in `repeats`."""
    # One byte for each line up to the last repeat, 1 for repeats: found at once, however many lines a text has.
    marks = "array_join(transform(repeats, (x, i) -> repeat('0', x - 1 - if(i = 0, -1, repeats[i - 1])) || '1'), '')"
    repeats = repeated_lines(docs).withColumn("marks", F.expr(marks).cast("binary"))
    kept = "array_join(filter(split(text, '\n'), (x, i) -> substring(marks, i + 1, 1) <> X'31'), '\n')"
    return (
        docs.join(repeats, "doc_id", "left")
        .withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.expr(kept)))
        .drop("marks")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those removed as repeats, and a digest of the text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("lines"))
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.greatest("lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("repeats"), F.lit(0)).cast("long").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
