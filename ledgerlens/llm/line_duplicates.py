"""Removal of lines that repeat, exactly or nearly, across documents.

The distinct lines of all documents are joined by edit distance.  A line is
split into one segment more than the edits allowed, so that at least one
segment of a similar line is intact.  Segments are indexed by line length and
place, and each line probes the index with those of its substrings that can
match, given both lengths.  Pairs found are verified by a banded bit-parallel
edit distance.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import written
from ledgerlens.operators.lookup import lookup
from ledgerlens.session import cut_lineage

#: Lengths of beginnings and endings that are compared before a pair is formed.
_ENDS = (16, 32, 64, 96, 128, 160, 192, 224)
#: Size of the bitmap of lines that resemble others, in words of 64 bits; a power of two.
_BITMAP_WORDS = 1 << 18


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _segment(length: Column, edits: int, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line of that length."""
    start = F.floor(length * i / (edits + 1)).cast("int")
    return start, F.floor(length * (i + 1) / (edits + 1)).cast("int") - start


def _keys(line: Column, length: Column, edits: int, probe: bool) -> Column:
    """Hashes of a line's own segments, or of the substrings that can equal a segment of
    a line up to ``edits`` shorter."""
    keys = []
    for shorter in range(edits + 1 if probe else 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, edits, i)
            # With i edits at most on the left, and the rest on the right, only these shifts
            # leave a match that no earlier segment finds.
            least = max(-i, shorter - (edits - i)) if probe else 0
            most = min(i, shorter + (edits - i)) if probe else 0
            keys += [F.xxhash64(length - shorter, F.lit(i), F.substring(line, start + (1 + shift), size))
                     for shift in range(least, most + 1)]
    return F.array(*keys)


def _ends(line: Column, length: Column) -> list[Column]:
    """Eight bits of the hash of each beginning, and of each ending, packed into two numbers."""
    packed = []
    for part in (lambda n: F.substring(line, 1, n), lambda n: F.substring(line, -n, n)):
        value = F.lit(0).cast("bigint")
        for k, n in enumerate(_ENDS):
            value = value.bitwiseOR(F.shiftleft(F.xxhash64(part(n)).bitwiseAND(255), 8 * k))
        packed.append(value)
    return packed


def _one_edit_apart(a: str, b: str) -> Column:
    """Whether equal beginnings and endings leave room for one edit only between them.

    An edit at place ``e`` leaves all beginnings up to ``e`` and all endings behind it.
    """
    def reach(x: str, y: str) -> Column:
        differ, out = F.col(x).bitwiseXOR(F.col(y)), F.lit(0)
        for k in range(len(_ENDS)):
            out = F.when(differ.bitwiseAND((1 << 8 * (k + 1)) - 1 if k < 7 else -1) == 0, _ENDS[k]).otherwise(out)
        return out

    shorter = F.least(F.col(f"{a}_length"), F.col(f"{b}_length"))
    # The steps between the lengths that are compared are at most 32 wide.
    return (reach(f"{a}_begin", f"{b}_begin") + reach(f"{a}_end", f"{b}_end")
            >= F.least(F.lit(_ENDS[-1]), shorter - 65))


def edit_distance_within(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two arrays of characters whose lengths differ by ``edits`` at most.

    Exact up to ``edits``, and larger than ``edits`` otherwise.  Follows the band
    of the dynamic programme around its diagonal, one column per character of
    ``b`` and one bit per row of the band (Hyyrö 2003).  Both need at least
    ``edits`` characters.
    """
    width = 2 * edits + 2
    every, top = (1 << width) - 1, 1 << (width - 1)
    long = lambda x: F.lit(x).cast("bigint")
    flip = lambda x: x.bitwiseXOR(long(every))

    def column(state: Column, at: Column) -> Column:
        up, down, distance = state["up"], state["down"], state["distance"]
        same = long(0)
        for bit in range(width):
            row = at + (edits + 1 - width + bit)
            same = same.bitwiseOR(F.when((row >= 0) & (F.get(a, F.greatest(row, F.lit(0))) == F.get(b, at)),
                                         long(1 << bit)).otherwise(long(0)))
        return F.struct(same.alias("same"), up.alias("up"), down.alias("down"), distance.alias("distance"), at.alias("at"))

    def diagonal(s: Column) -> Column:
        same, up, down = s["same"], s["up"], s["down"]
        return F.struct(
            (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(long(every)).alias("zero"),
            up.alias("up"), down.alias("down"), s["distance"].alias("distance"), s["at"].alias("at"))

    def across(s: Column) -> Column:
        return F.struct(s["zero"].alias("zero"), s["down"].bitwiseOR(flip(s["zero"].bitwiseOR(s["up"]))).alias("more"),
                        s["zero"].bitwiseAND(s["up"]).alias("less"), s["distance"].alias("distance"), s["at"].alias("at"))

    def following(s: Column) -> Column:
        # Down the diagonal until the last row of ``a``, then along that row.
        past = s["at"] - (F.size(a) - edits)
        row = F.call_function("shiftright", long(top), past + 1)
        bit = lambda x: F.when(x.bitwiseAND(row) != 0, 1).otherwise(0)
        distance = s["distance"] + F.when(past < 0, F.when(s["zero"].bitwiseAND(long(top)) != 0, 0).otherwise(1)).otherwise(
            bit(s["more"]) - bit(s["less"]))
        shifted = F.shiftright(s["zero"], 1)
        return F.struct(s["less"].bitwiseOR(flip(shifted.bitwiseOR(s["more"]))).alias("up"),
                        shifted.bitwiseAND(s["more"]).alias("down"), distance.cast("int").alias("distance"))

    start = F.struct(long(every ^ ((1 << (width - edits - 1)) - 1)).alias("up"), long(0).alias("down"),
                     F.lit(edits).alias("distance"))
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start,
                       lambda s, at: _let(_let(_let(column(s, at), diagonal), across), following))["distance"]


def _differing_parts(a: Column, b: Column, edits: int) -> Column:
    """``a`` and ``b`` as arrays ``x`` and ``y`` of characters, without the long beginning and
    ending that they share; at least ``edits`` characters stay."""
    shorter = F.least(F.length(a), F.length(b))
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])

    def shared(most: Column, part: Callable[[Column, Column, Column], Column]) -> Column:
        """The largest number of characters up to ``most`` that both have in common."""
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            (n <= most - step) & (part(a, n, step) == part(b, n, step)), n + step).otherwise(n))

    def cut(s: Column) -> Column:
        rest = lambda x: F.split(F.substring(x, s["begin"] + 1, F.length(x) - s["begin"] - s["end"]), "")
        return F.struct(rest(a).alias("x"), rest(b).alias("y"))

    begin = F.greatest(shared(shorter, lambda x, n, step: F.substring(x, n + 1, step)) - edits, F.lit(0))
    return _let(_let(begin, lambda n: F.struct(n.alias("begin"), shared(
        shorter - n - edits, lambda x, m, step: F.substring(x, -m - step, step)).alias("end"))), cut)


def _wanted(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``key`` is in ``keys``.

    Most lines resemble no other.  A bitmap over the keys, broadcast with 4 MB at
    most, drops nearly all of those before their text is shuffled.
    """
    word = F.shiftrightunsigned("key", 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("key").bitwiseAND(63).cast("int"))
    bitmap = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = lines.join(F.broadcast(bitmap), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")
    return likely.join(keys, "key", "left_semi")


def similar_lines(lines: DataFrame, edits: int = 1, same_numbers: bool = False) -> DataFrame:
    """Pairs (a, b) of keys of different lines at most ``edits`` edits apart.

    ``lines`` has ``key`` (a well-mixed hash that identifies the text) and ``line``, of
    at least ``edits`` + 1 characters; repeated rows are harmless.  With ``same_numbers``
    lines that hold different numbers are not similar.
    """
    line, length = F.col("line"), F.length("line")
    begin, end = _ends(line, length)
    measured = written(
        lines.groupBy("key").agg(F.first(F.struct(
            length.alias("length"), begin.alias("begin"), end.alias("end"), _keys(line, length, edits, False).alias("own"),
            _keys(line, length, edits, True).alias("probes"))).alias("line")).select("key", "line.*"), "line-segments")

    def side(name: str, segments: str) -> DataFrame:
        return measured.select(F.explode(F.array_distinct(segments)).alias(segments),
                               *[F.col(c).alias(f"{name}_{c}") for c in ("key", "length", "begin", "end")])

    # Lines of one length find each other from both sides.
    matches = (F.col("a_key") != F.col("b_key")) & (
        (F.col("a_length") != F.col("b_length")) | (F.col("a_key") < F.col("b_key")))
    if edits == 1:
        matches = matches & _one_edit_apart("a", "b")
    found = side("a", "own").join(side("b", "probes"), (F.col("own") == F.col("probes")) & matches)
    pairs = written(found.select(F.col("a_key").alias("a"), F.col("b_key").alias("b")).distinct(), "line-pairs")
    texts = written(_wanted(lines, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
                    .select("key", "line").dropDuplicates(["key"]), "line-texts")
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    if same_numbers:
        held = lambda c: F.regexp_extract_all(c, F.lit(r"(?<![\p{L}0-9])[0-9]+"), F.lit(0))
        both = both.where(held("x") == held("y"))
    distance = _let(_differing_parts(F.col("x"), F.col("y"), edits),
                    lambda s: edit_distance_within(s["x"], s["y"], edits))
    return both.where((F.abs(F.length("x") - F.length("y")) <= edits) & (distance <= edits)).select("a", "b")


def _removed(pairs: DataFrame, seen: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``key`` of the lines that are similar to an earlier one which itself stays.

    In each round a line that no earlier one resembles stays, and those that resemble it
    go.  Lines that resembled only those that went are judged in the next round.
    """
    first = seen.select("key", "first")
    both = pairs.join(first.toDF("a", "fa"), "a").join(first.toDF("b", "fb"), "b")
    ahead = F.struct("fa", "a") < F.struct("fb", "b")
    edges = cut_lineage(both.select(F.when(ahead, F.col("a")).otherwise(F.col("b")).alias("early"),
                                    F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("late")).distinct())
    gone = edges.select(F.col("late").alias("key")).limit(0)
    for _ in range(max_rounds):
        if edges.isEmpty():
            return gone
        stays = edges.select("early").distinct().join(edges.select(F.col("late").alias("early")), "early", "left_anti")
        goes = cut_lineage(edges.join(stays, "early", "left_semi").select(F.col("late").alias("key")).distinct())
        gone = cut_lineage(gone.union(goes))
        edges = cut_lineage(edges.join(stays, "early", "left_anti").join(goes.toDF("early"), "early", "left_anti")
                            .join(goes.toDF("late"), "late", "left_anti").select("early", "late"))
    raise RuntimeError(f"similar lines are still undecided after {max_rounds} rounds")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1,
                          least_chars: int = 20, count_col: str | None = "removed_lines") -> DataFrame:
    """Remove every line that repeats an earlier one with at most ``edits`` edits.

    Earlier means in a document with a smaller id, or higher up in the same.
    A line goes only if it resembles one that stays, so a chain of small changes
    does not take lines that differ much.  Lines with different numbers are never
    taken for each other.
    Lines with fewer than ``least_chars`` characters are structure and stay.
    A document in which nothing else would remain is left whole, because
    copies of documents are not a matter of lines.

    Returns all rows and columns of ``docs`` and ``count_col``, the number of lines
    removed, which takes the place of a column of that name; NULL leaves it out.  Texts that
    are NULL or empty, and rows without an id, stay as they are.  Rows that
    share an id are treated alike: a line place repeated in one goes in all.
    """
    source = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).where("_doc is not null")
    lines = source.select("_doc", F.posexplode(F.split("_text", "\n")).alias("place", "line")).where(
        F.length("line") >= max(least_chars, edits + 1)).withColumn("key", F.xxhash64("line"))
    placed = lines.select("key", F.struct("_doc", "place").alias("at"))
    seen = written(placed.groupBy("key").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    similar = _removed(similar_lines(lines.select("key", "line"), edits, same_numbers=True), seen)
    # Only lines that occur again, or that resemble another, can go.
    repeated = written(seen.join(similar.withColumn("similar", F.lit(True)), "key", "left").where("n > 1 or similar")
                       .select("key", F.when(F.col("similar").isNull(), F.col("first")).alias("first"), "n"), "repeated-lines")
    gone = lookup(placed, repeated, "key", "n", "at", "inner").where(
        F.col("first").isNull() | (F.col("at") != F.col("first")))
    # A bit for each removed line, 64 to a number, so that long documents stay small.
    word, bit = F.floor(F.col("at.place") / 64).cast("int"), (F.col("at.place") % 64).cast("int")
    words = gone.groupBy(F.col("at._doc").alias("_doc"), word.alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at.place % 64 as int))")).alias("bits"))
    marks = words.groupBy("_doc").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words"))
    joined = docs.join(marks, F.col(id_col) == F.col("_doc"), "left")
    dense = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys("_words"))),
                        lambda k: F.coalesce(F.element_at("_words", k), F.lit(0).cast("bigint")))
    stays = lambda line, place: F.coalesce(
        F.expr("0L").eqNullSafe(F.get("_dense", F.floor(place / 64).cast("int")).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64))), F.lit(True)) | F.get(
        "_dense", F.floor(place / 64).cast("int")).isNull()
    parts = F.split(text_col, "\n")
    left = joined.withColumn("_dense", dense).withColumn(
        "_left", F.when(F.col("_dense").isNotNull(), F.filter(parts, stays)))
    text = F.array_join("_left", "\n")
    changed = F.col("_left").isNotNull() & (F.trim(F.translate(text, "\r\n\t", "   ")) != "")
    columns = [F.when(changed, text).otherwise(F.col(c)).alias(c) if c == text_col else docs[c]
               for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.when(changed, F.size(parts) - F.size("_left")).otherwise(0).alias(count_col))
    return left.select(*columns)
