"""Document fingerprints that are close for texts at a small edit distance: Order MinHash.

After Marçais, DeBlasio, Pandey and Kingsford (2019).  A text's elements are its
runs of ``GRAM`` tokens, each numbered by how often it occurred before, so
repeats differ.  Each of ``SIZE`` orderings of all elements picks the two
smallest ones; they are put back in text order and hashed together.  A changed
word therefore alters few hashes, while moved text alters many.

An ordering is the circle of all hash values, read from one of ``SIZE`` evenly
spaced points.  The elements are hashed and sorted once, and each point's two
smallest are the next two on the circle.  Everything is built-in column
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcube.llm.documents import content

SIZE = 64
#: Tokens are runs of non-space characters, cut after eight so that texts without spaces have them too.
TOKEN = r"\S{1,8}"
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    """A hash and a position in one number, so that plain numbers are sorted."""
    return F.shiftleft(_hash_part(hashed), _PLACE_BITS).bitwiseOR(place.cast("long"))


def _steps(n: Column) -> Column:
    """Powers of two from the largest within ``n`` down to 1."""
    return F.transform(F.sequence(F.floor(F.log2(F.greatest(n, F.lit(1)))).cast("int"), F.lit(0)), lambda e: F.pow(2, e).cast("int"))


def _numbered(grams: Column) -> Column:
    """Sorted packed grams; a repeated one is hashed again with the number of equal grams before it."""

    def same(at: Column, x: Column) -> Column:
        return _hash_part(F.get(grams, at)) == _hash_part(x)

    def again(x: Column, i: Column, steps: Column) -> Column:
        # Equal grams lie together.  Most are pairs; else the way back to the first is found in halving steps.
        first = F.aggregate(steps, i, lambda at, step: F.when(same(at - step, x), at - step).otherwise(at))
        before = F.when(same(i - 2, x), i - first).otherwise(1)
        return _packed(F.xxhash64(_hash_part(x), before), x.bitwiseAND(_PLACE))

    return _let(
        _steps(F.size(grams)),
        lambda steps: F.transform(grams, lambda x, i: F.when(same(i - 1, x), again(x, i, steps)).otherwise(x)),
    )


def _picked(elements: Column) -> Column:
    """For each point of the circle, the hash of its next two elements in text order."""
    n = F.size(elements)
    points = F.array(*[F.lit((k << 64) // SIZE - (1 << 63)) for k in range(SIZE)])

    def pair(a: Column, b: Column) -> Column:
        in_order = a.bitwiseAND(_PLACE) <= b.bitwiseAND(_PLACE)
        x, y = _hash_part(a), _hash_part(b)
        return F.when(in_order, F.xxhash64(x, y)).otherwise(F.xxhash64(y, x)).bitwiseAND(0xFFFF).cast("int")

    def at_point(point: Column, steps: Column) -> Column:
        def forward(at: Column, step: Column) -> Column:
            return F.when((at + step <= n) & (F.get(elements, at + step - 1) < point), at + step).otherwise(at)

        return _let(
            F.aggregate(steps, F.lit(0), forward),
            lambda at: pair(F.get(elements, at % n), F.get(elements, (at + 1) % n)),
        )

    return _let(_steps(n), lambda steps: F.transform(points, lambda point: at_point(point, steps)))


def signature(text: Column) -> Column:
    """The text's ``SIZE`` hashes (array of int); all -1 for a text without tokens."""
    none = F.array_repeat(F.lit(-1), SIZE)

    def of_tokens(tokens: Column) -> Column:
        grams = F.transform(tokens, lambda word, i: _packed(F.xxhash64(word, F.get(tokens, i + 1)), i))
        return F.when(F.size(tokens) == 0, none).otherwise(
            _let(F.sort_array(grams), lambda g: _let(F.sort_array(_numbered(g)), _picked))
        )

    return _let(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), of_tokens)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two signatures, from 0 to 1."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.lit(float(SIZE))


def as_text(signed: Column) -> Column:
    """A signature as a string of four hexadecimal digits for each hash."""
    return F.array_join(F.transform(signed, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFF)), 4, "0")), "")


def with_next(docs: DataFrame, id: str, columns: list[str], parts: int) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next smaller id; the smallest id is followed by the largest.

    Rows are dealt to ``parts`` ranges of ids.  Each range also gets the row that
    follows its last one, so no range needs another.  Rows without an id follow
    the smallest id; rows that repeat one follow each other.
    """
    cuts = F.percentile_approx(id, [k / parts for k in range(1, parts + 1)], 10_000)
    bounds, highest = docs.agg(cuts, F.max(id)).first()
    bounds = sorted(set(bounds or []) - {highest})
    if bounds:
        own = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(id)))
        opens_range = F.col(id).isin(bounds)
    else:
        own, opens_range = F.lit(0), F.lit(False)
    guards = F.array(
        F.struct(own.alias("part"), F.lit(False).alias("guard")),
        F.when(opens_range, F.struct((own + 1).alias("part"), F.lit(True).alias("guard"))),
        F.when(F.col(id).eqNullSafe(F.lit(highest)), F.struct(F.lit(0).alias("part"), F.lit(True).alias("guard"))),
    )
    order = Window.partitionBy("_at.part").orderBy("_at.guard", F.desc_nulls_last(id), *columns)
    return (
        docs.withColumn("_at", F.explode(F.filter(guards, lambda g: g.isNotNull())))
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("not _at.guard")
        .drop("_at")
    )


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last half replaced by as many characters from the
    start of the next document (by descending id; after the last, the first).
    Returns ``(<id>, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``; the last two compare the text's fingerprint with
    its edited copy's and with the next document's.

    Null text counts as empty; texts without a token are all alike.  Repeated
    rows are kept and follow each other.  An empty table gives an empty result;
    further columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col(id).alias("id"), content(text).alias("text"))
    signed = own.withColumn("signed", signature(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    both = with_next(signed, "id", ["text", "signed"], parts).select(
        "id", F.char_length("text").cast("long").alias("n_chars"), "signed", "next_signed", edited.alias("edited")
    )
    return both.withColumn("edited_signed", signature(F.col("edited"))).select(
        F.col("id").alias(id),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signed")).alias("fingerprint"),
        as_text(F.col("edited_signed")).alias("edited_fingerprint"),
        likeness(F.col("signed"), F.col("edited_signed")).alias("near_edited"),
        likeness(F.col("signed"), F.col("next_signed")).alias("near_next"),
    )
