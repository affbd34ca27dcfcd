"""Find secrets in texts: known forms, and strings that a battery of tests finds random.

Known forms are assignments to names like ``password``, access keys and long
hexadecimal digests.  Any other long run of key characters is tested against
the alphabet of its inferred encoding:

* chi-squared: are all characters of the alphabet about equally frequent,
* serial correlation: is a character's place in the alphabet unrelated to the next one's,
* runs: do lower case, upper case and digits change as often as in a random string.

Short ordinary strings can pass by chance.  The runs test therefore also gives
the highest probability that an ordinary string of that length changes so often,
and the Benjamini-Hochberg procedure over all strings of the table keeps the
share of false discoveries below ``FALSE_SHARE``.  Everything is built-in column
functions.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.llm.documents import content

#: Forms in the order that spans at one place are listed in.  The value of an assignment has 6 characters or more.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_KEY_LIKE = r"[A-Za-z0-9+/_-]{20,}"

#: Every assignment holds one of these in lower case, and every string with enough changes holds one of those changes.
_NAMES = ("passw", "secret", "token", "api")
_CHANGE = "[a-z][A-Z0-9]|[0-9][A-Za-z]"

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
#: Encodings from the narrowest: the characters allowed, and the alphabet in order of value.
_ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER),
    ("^[0-9A-Za-z_-]+$", _UPPER + _LOWER + _DIGITS + "-_"),
    ("", _UPPER + _LOWER + _DIGITS + "+/"),
)
#: Standard deviations from a random string's value beyond which a test rejects it.
LIMIT = 3.5
#: Highest rate at which ordinary strings change between lower case, upper case, digits and signs.
ORDINARY_CHANGES = 0.25
FALSE_SHARE = 0.01
#: Evidence is counted in steps of a tenth of a power of ten, up to this many.
_MOST_STEPS = 1000

_SPAN = "array<struct<start:int,kind:int,end:int,step:int>>"


def _none() -> Column:
    return F.array().cast(_SPAN)


def _spans(text: Column, pattern: str, kind: str, keep=None, step=None) -> Column:
    """All matches of a pattern, leftmost first, with their places counted in characters."""

    def add(found: Column, piece: Column) -> Column:
        match = F.regexp_extract(piece, pattern, 0)
        end = found["at"] + F.char_length(piece)
        span = F.struct(
            (end - F.char_length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            (step(match) if step else F.lit(0)).alias("step"),
        )
        more = F.concat(found["spans"], F.array(span))
        return F.struct(end.alias("at"), (F.when(keep(piece), more).otherwise(found["spans"]) if keep else more).alias("spans"))

    # Each piece is a match with the text before it, so lengths add up to places.  \G stops retries within a gap.
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){pattern}"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), _none().alias("spans"))
    return F.aggregate(pieces, start, add, lambda found: found["spans"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _evidence(string: Column) -> Column:
    """Steps of evidence that the string is random; 0 if a test rejects it."""
    n = F.char_length(string).cast("double")

    def passes(alphabet: str) -> Column:
        size = len(alphabet)
        count = lambda c: n - F.char_length(F.replace(string, c, F.lit("")))
        squares = _total(F.transform(F.array(*map(F.lit, alphabet)), lambda c: F.pow(count(c), 2)))
        chi = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        off_centre = F.transform(
            F.split(string, ""), lambda c: F.position(c, F.lit(alphabet)).cast("double") - (size + 1) / 2
        )
        products = F.zip_with(off_centre, F.slice(off_centre, 2, F.size(off_centre)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
        serial = _total(products) / ((size**2 - 1) / 12) / F.sqrt(n - 1)
        kinds = [sum(c in kind for c in alphabet) / size for kind in (_LOWER, _UPPER, _DIGITS)]
        rate = 1 - sum(k * k for k in kinds)
        runs = (changes - rate * (n - 1)) / F.sqrt(rate * (1 - rate) * (n - 1))
        return (F.abs(chi) <= LIMIT) & (F.abs(serial) <= LIMIT) & (F.abs(runs) <= LIMIT)

    changes = F.char_length(F.regexp_replace(string, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) - 1.0
    random = F.lit(None).cast("boolean")
    for allowed, alphabet in reversed(_ENCODINGS):
        random = passes(alphabet) if not allowed else F.when(string.rlike(allowed), passes(alphabet)).otherwise(random)
    # Chernoff's bound on seeing so many changes in an ordinary string.
    share = F.least(changes / (n - 1), F.lit(0.999999))
    surprise = share * F.log(share / ORDINARY_CHANGES) + (1 - share) * F.log((1 - share) / (1 - ORDINARY_CHANGES))
    steps = F.floor((n - 1) * surprise / math.log(10) * 10).cast("int")
    # Few strings change often enough, so the other tests rarely run.
    return F.when(share <= ORDINARY_CHANGES, 0).when(random, F.least(steps, F.lit(_MOST_STEPS))).otherwise(0)


def _candidates(text: Column) -> Column:
    """Key-like strings of texts in which any string changes between kinds of characters."""
    return F.when(text.rlike(_CHANGE), _spans(text, _KEY_LIKE, "random", step=_evidence)).otherwise(_none())


def _known(text: Column) -> Column:
    """Spans of the known forms.  A quick look first spares most texts the search for places."""
    named = functools.reduce(Column.__or__, [F.contains(F.lower(text), F.lit(name)) for name in _NAMES])
    long_value = lambda piece: F.char_length(F.regexp_extract(piece, _ASSIGN, 1)) >= 6
    return F.concat(
        F.when(named, _spans(text, _ASSIGN, "assign", keep=long_value)).otherwise(_none()),
        F.when(F.contains(text, F.lit("AKIA")), _spans(text, _ACCESS, "access")).otherwise(_none()),
        F.when(text.rlike(_HEX), _spans(text, _HEX, "hex")).otherwise(_none()),
    )


def least_evidence(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> int:
    """Steps of evidence that a string needs, so that few of all strings found are ordinary ones."""
    tested = docs.select(F.explode(_candidates(content(text))).alias("span")).groupBy("span.step").count()
    counts = sorted(tested.collect(), reverse=True)  # at most _MOST_STEPS + 1 rows
    total, found, least = sum(r["count"] for r in counts), 0, _MOST_STEPS + 1
    for row in counts:
        found += row["count"]
        if row["step"] and 10 ** (-row["step"] / 10) <= false_share * found / total:
            least = row["step"]
    return least


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end), by start and then kind; end is exclusive.

    ``kind`` is a place in ``KINDS``.  Random strings that touch a known form are
    left to it.  Null text counts as empty and has no spans.  Repeated rows are
    kept.  A column named ``secrets`` is replaced.
    """
    least = least_evidence(docs, text)
    body = content(text)
    apart = lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    random = F.filter("_random", lambda s: (s["step"] >= least) & apart(s))
    return (
        docs.drop("secrets")
        .withColumns({"_known": _known(body), "_random": _candidates(body)})
        .withColumn("secrets", F.sort_array(F.concat("_known", random)))
        .drop("_known", "_random")
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def describe_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<id>, n_assign, n_access, n_hex, base_sha256, spans, n_random)`` for every row.

    ``spans`` lists ``kind:start:end``, joined by commas; ``base_sha256`` is the
    digest of that list without random strings.
    """
    found = find_secrets(docs.select(F.col(id), F.col(text).alias("text")))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    digest, spans = F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    return found.select(id, *map(number, KINDS[:-1]), digest, spans, number("random"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; other rows and columns stay as they are."""

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(done["text"], before, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), new.alias("text"))

    masked = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        cut,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
    return find_secrets(docs, text).withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text))).select(docs.columns)
