"""Fuzzy duplicate lines across documents, with DataFrame functions only.

Lines are normalised and sketched by the least hashes of their runs of three words.
An edit only changes the runs around it, so lines that are alike share a hash
of their sketches and meet in its bucket.  Runs around long words come first, as many
unlike lines share runs of short ones.  Lines of few words also meet by their first
and last half, as an edit may change all their runs.  Candidates are verified by edit
similarity, linked lines form groups, and the first line of each group stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.grouping import connected_components
from hearth.session import checkpoint_root, new_work_dir

WHITE = " \t\n\x0b\f\r"
SIMILARITY = 0.8
SKETCH = 6  # least hashes by which a line meets others
WIDE = 16  # least hashes by which pairs that met are compared before their texts are
FEW_WORDS = 4  # lines up to this length also meet by their halves
COMMON = 64  # lines in a bucket above which long lines meet by two shared hashes
FEW_RUNS = 8  # from this number of hashes on, lines that are alike share two or more
LONG = 200  # characters above which edits are counted in words, as their number of steps is the square of the length
BROADCAST_LINES = 1_000_000  # candidate lines up to this number are sent to every task


def normal_line(line: Column) -> Column:
    """Lower case, single spaces, none at the ends."""
    spaced = reduce(or_, (F.contains(line, F.lit(s)) for s in ("  ", *WHITE[1:])))  # most lines need no pattern, which is slow
    return F.trim(F.when(spaced, F.regexp_replace(F.lower(line), r"\s+", " ")).otherwise(F.lower(line)))


def _stored(rows: DataFrame) -> DataFrame:
    """Rows written once as Parquet: hashes take half the space of a checkpoint, and each step reads only its columns."""
    folder = new_work_dir(rows.sparkSession, "lines")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _short(run: Column) -> Column:
    return run.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))


def _normalised(lines: DataFrame) -> DataFrame:
    content = lines.where(F.ltrim("line", F.lit(WHITE)) != "")  # a filter on the normal line would build it twice
    return content.withColumn("line", normal_line(F.col("line"))).withColumn("key", F.xxhash64("line"))


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines with content: ``(doc_id, line_no, line, key)``, where ``key`` hashes the normalised line."""
    return _normalised(_split(docs, id_col, text_col))


def ranked_run(before: Column, word: Column, after: Column) -> Column:
    """Hash of a run of three words; the longer its middle word, the smaller it is."""
    return F.shiftrightunsigned(F.xxhash64(before, F.lit(0), word, after), 6) - F.shiftleft(F.least(F.length(word), F.lit(31)).cast("long"), 58)


def line_sketches(lines: DataFrame) -> DataFrame:
    """Each distinct line: ``(key, first, size, sketch, wide)``.

    ``first`` is its first place, ``size`` its length in characters, ``sketch`` has the hashes by which it
    meets others, and ``wide`` short forms of more of them.
    """
    words = lines.select("key", "line", F.struct("doc_id", "line_no").alias("first"), F.split("line", " ").alias("words"))
    runs = F.transform("words", lambda w, i: ranked_run(F.get("words", i - 1), w, F.get("words", i + 1)))
    length = F.length("line")
    # Halves of nearby lengths, so that one more or less character does not part two lines.
    halves = F.array(*(F.xxhash64(F.lit(side), half) for k in (0, 1) for side, half in (
        (1, F.substring("line", F.lit(1), F.floor(length / 2) - k)), (2, F.substring("line", -(F.floor(length / 2) - k), length)))))
    hashed = words.select("key", "first", length.alias("size"), F.when(F.size("words") <= FEW_WORDS, halves).alias("halves"),
                          F.slice(F.sort_array(F.array_distinct(runs)), 1, WIDE).alias("least"))
    least = F.slice("least", 1, SKETCH)
    sketch = F.when(F.col("halves").isNull(), least).otherwise(F.array_distinct(F.concat(least, "halves")))
    short = F.transform("least", _short)
    return hashed.select("key", "first", "size", sketch.alias("sketch"), short.alias("wide")).groupBy("key").agg(
        F.min("first").alias("first"), F.min("size").alias("size"), F.min("sketch").alias("sketch"), F.min("wide").alias("wide"))


def similar_sketches(a: Column, b: Column) -> Column:
    """Whether two lines share enough runs for the similarity; alike long lines share about half of them."""
    shorter = F.least(F.size(a), F.size(b))
    return F.size(F.array_intersect(a, b)) >= F.when(shorter >= 12, 3).when(shorter >= FEW_RUNS, 2).otherwise(0)


def _shared(members: DataFrame, *more: Column) -> DataFrame:
    """Buckets with two lines or more, their number of lines and their smallest key, the hub."""
    return members.groupBy("bucket").agg(F.count("*").alias("lines"), F.min("key").alias("hub"), *more).where("lines > 1")


def bucket_members(sketches: DataFrame) -> DataFrame:
    """Lines that share a hash with another: ``(bucket, hub, key, size, wide)``.

    A run that stands in very many lines says little about them.  Its lines meet
    where they share any second run of ``wide``, which ``similar_sketches`` asks of them anyway.
    Lines of few runs need not share two, so they stay together with all lines of their length.
    """
    one = sketches.select(F.explode("sketch").alias("bucket"), "key", "size", (F.size("wide") < FEW_RUNS).alias("few")).repartition("bucket")
    met = _stored(one.join(_shared(one, F.max(F.when(F.col("few"), F.col("size"))).alias("longest_few")), "bucket"))
    common = F.col("lines") > COMMON
    together = met.where(~common | (F.col("size") * SIMILARITY - 1e-9 <= F.col("longest_few"))).select("bucket", "hub", "key", "size")
    long = met.where(common & ~F.col("few")).select("bucket", "key", "size").join(sketches.select("key", "wide"), "key")
    first, other = _short(F.col("bucket")), F.col("other")
    two = long.select("key", "size", "bucket", F.explode("wide").alias("other")).where(first != other).select(
        F.xxhash64(F.least(first, other), F.greatest(first, other)).alias("bucket"), "key", "size").distinct()
    members = together.unionByName(two.join(_shared(two).drop("lines"), "bucket"))
    return members.join(sketches.select("key", "wide"), "key")


def _may_match(a: str, b: str) -> Column:
    """Whether the lengths and the shared runs allow the similarity."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * SIMILARITY - 1e-9) & similar_sketches(F.col(f"{a}.wide"), F.col(f"{b}.wide"))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)`` of each bucket's hub with its other members."""
    hubs = members.where("key = hub")
    return members.where("key > hub").alias("b").join(hubs.alias("a"), "bucket").where(_may_match("a", "b")).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def pairs_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """All candidate pairs ``(a, b)`` that ``groups(id, component)`` does not join yet and no hub met.

    Every such pair has a line outside its bucket's largest group, so lines within
    a large group are never paired with each other.
    """
    placed = members.join(groups.toDF("key", "component"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
    mixed = main.where("parts > 1").select("bucket", F.col("top.component").alias("main"))
    placed = placed.where("key <> hub").join(mixed, "bucket")
    a, b = placed.where("component <> main").alias("a"), placed.alias("b")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.key") < F.col("b.key"))
    met = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component")) & once & _may_match("a", "b")
    return a.join(b, met).select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def word_signs(line: Column) -> Column:
    """A line with one character for each word, so that edits of long lines are counted in words."""
    code = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD000)) + 0x100), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def similar_lines(a: Column, b: Column) -> Column:
    """Whether the edit distance is at most a fifth of the longer line, both counted in characters, or in words for long lines."""
    longer, shorter = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    most = F.floor(longer * (1 - SIMILARITY) + 1e-9).cast("int")
    return (longer - shorter <= most) & (F.call_function("levenshtein", a, b, most) >= 0)


def group_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group repeated and nearly repeated lines: ``(doc_id, line_no, group_id, kept)`` per line with content.

    ``line_no`` counts from 0 and ``kept`` marks the first line of each group in
    order of document and line, null ids first.  Null and empty texts have no lines;
    blank lines are not listed.  Rows that repeat an id and its text count once.
    """
    checkpoint_root(docs.sparkSession)
    lines = document_lines(docs, id_col, text_col)
    place = F.struct("doc_id", "line_no")
    distinct = _stored(line_sketches(lines))
    members, firsts = _stored(bucket_members(distinct)), distinct.select("key", "first")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("key")
        first = firsts.join(wanted, "key").select(F.col("key").alias("same"), F.col("first.doc_id").alias("at_doc"),
                                                  F.col("first.line_no").alias("at_line")).checkpoint()
        sent = F.broadcast(first) if first.count() <= BROADCAST_LINES else first
        here = F.col("doc_id").eqNullSafe(F.col("at_doc")) & (F.col("line_no") == F.col("at_line"))
        holders = docs.join(sent.select(F.col("at_doc").alias("holder")).distinct(), F.col(id_col).eqNullSafe(F.col("holder")), "left_semi")
        found = _normalised(_split(holders, id_col, text_col).join(sent, here)).where("key = same")
        texts = found.select("key", "line").dropDuplicates(["key"]).checkpoint()
        texts = texts.select("key", "line", F.when(F.length("line") > LONG * SIMILARITY, word_signs(F.col("line"))).alias("signs"))
        long = F.greatest(F.length("line_a"), F.length("line_b")) > LONG
        both = pairs.join(texts.toDF("a", "line_a", "signs_a"), "a").join(texts.toDF("b", "line_b", "signs_b"), "b").select(
            "a", "b", *(F.when(long, F.col(f"signs_{x}")).otherwise(F.col(f"line_{x}")).alias(f"line_{x}") for x in "ab"))
        return both.where(similar_lines(F.col("line_a"), F.col("line_b"))).select("a", "b").checkpoint()

    # Most lines of a group are like their bucket's hub.  Of the rest, only pairs that are still apart are compared.
    links = verified(hub_pairs(members))
    groups = connected_components(links).checkpoint()
    groups = connected_components(links.union(verified(pairs_apart(members, groups)))).toDF("key", "component").checkpoint()
    grouped = groups.join(firsts, "key")
    leading = grouped.groupBy("component").agg(F.min("first").alias("leads"))
    grouped = grouped.join(leading, "component").select("key", "component", "leads")
    named = firsts.join(grouped, "key", "left").select(
        "key", F.coalesce("component", "key").alias("group_id"), F.coalesce("leads", "first").alias("first"))
    return lines.select("doc_id", "line_no", "key").distinct().join(named, "key").select(
        "doc_id", "line_no", "group_id", place.eqNullSafe(F.col("first")).alias("kept"))
