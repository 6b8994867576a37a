"""Secrets in whole texts: known formats, and strings too random to be written by a person.

Everything is built from Spark SQL functions. Strings of 20 and more letters, digits and signs go
through a battery of tests for randomness: how evenly they use the alphabet of their encoding
(chi-squared), how often they switch between kinds of characters (runs), and whether neighbouring
characters go together (serial correlation). A corpus holds millions of such strings, so the level at which one
counts as random is set by controlling the share of false discoveries, separately for each class of length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed: pattern, and the group with its least length.
KINDS = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: What a text has to contain for a kind to occur at all; spares the search for places in other texts.
#: For `assign`, a look at the first letter spares trying each of the words at every character.
_HINTS = {"assign": r"(?=[apstAPST])" + KINDS["assign"][0], "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
RANDOM = "random"
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: A text with a candidate. Shorter words are stepped over whole, so each character is looked at once.
_HAS_CANDIDATE = r"^(?:[\w+/-]{0,19}+[^\w+/-]++)*+[\w+/-]{20}"
#: Written words: chance that two of their characters are equal, and that neighbours differ in kind.
EQUAL_IN_WORDS, SWITCH_IN_WORDS = 0.066, 0.15
#: Accepted share of false discoveries among the strings reported as random.
FALSE_DISCOVERIES = 0.01
_BINS_PER_POWER, _LAST_BIN = 10, 3000
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _places(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of all matches whose `group` has `least` characters or more, from the text between matches."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), judged.alias("judged"))

    def follow(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(F.length(part["judged"]) >= least, F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
        return F.struct(end.alias("at"), found.cast(_SPAN).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    return F.aggregate(parts, begin, follow, lambda seen: seen["found"])


def known_secrets(text: Column, has_candidate: Column | None = None) -> Column:
    """Spans of the known kinds, by start and then kind; `start` and `end` count code points.

    Whether the text has a candidate for a random string can be given if it is known.
    """
    has_candidate = text.rlike(_HAS_CANDIDATE) if has_candidate is None else has_candidate
    none = F.array().cast(_SPAN)
    assign, access, hexadecimal = (
        F.when(text.rlike(_HINTS[kind]), _places(text, pattern, group, least, kind, rank)).otherwise(none)
        for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items())
    )
    # Access keys and hexadecimal strings are long enough to be candidates, too.
    return F.when(has_candidate, F.array_sort(F.concat(assign, access, hexadecimal))).otherwise(assign)


def randomness(token: Column) -> Column:
    """How surprising a string would be as written words: minus the power of ten of its p-value."""
    n = F.length(token).cast("double")
    characters = F.split(token, "")
    # The encoding that the string seems to be in, as the size of its alphabet.
    letters = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(token.rlike("^[A-Z0-9]+=*$"), 32.0).otherwise(64.0)

    def add_square(total: Column, character: Column) -> Column:
        times = n - F.length(F.replace(token, character, F.lit("")))
        return total + times * times

    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), add_square)
    chi_squared = letters / n * squares - n
    in_words = letters / n * (n + n * (n - 1) * EQUAL_IN_WORDS) - n
    spread = letters / n * F.sqrt(2 * n * (n - 1) * EQUAL_IN_WORDS * (1 - EQUAL_IN_WORDS))
    evenness = (in_words - chi_squared) / spread

    # Signs between words don't count as switches: paths and joined words are full of them.
    joined = F.regexp_replace(token, "[^A-Za-z0-9]", "")
    runs = F.size(F.regexp_extract_all(joined, F.lit("[a-z]+|[A-Z]+|[0-9]+"), F.lit(0)))
    switches = (runs - 1 - SWITCH_IN_WORDS * (n - 1)) / F.sqrt((n - 1) * SWITCH_IN_WORDS * (1 - SWITCH_IN_WORDS))

    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))

    def add(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)

    # Sums of whole numbers only: a mean inside the functions would be worked out again for every character.
    following = F.concat(F.slice(codes, F.lit(2), F.size(codes)), F.slice(codes, 1, 1))
    squared_sum = F.pow(add(codes), F.lit(2.0))
    together = n * add(F.zip_with(codes, following, lambda x, y: x * y)) - squared_sum
    alone = n * add(F.transform(codes, lambda x: x * x)) - squared_sum
    correlation = F.coalesce(F.try_divide(together, alone), F.lit(1.0))

    def rarity(total: Column) -> Column:
        z = total / math.sqrt(3)
        # The upper tail of the normal distribution, to within half a percent.
        tail = z * z / 2 + F.log(math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * F.sqrt(z * z + 5.51)))
        return F.when(z > 0, tail / math.log(10)).otherwise(0.0)

    tests = F.array(evenness, switches, -correlation * F.sqrt(n))
    return F.aggregate(tests, F.lit(0.0), lambda total, test: total + test, rarity)


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length.cast("double"))).cast("int")


def randomness_levels(docs: DataFrame, text: str = "text", share: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """For each class of length (powers of two) the randomness from which strings are reported.

    This is the procedure of Benjamini and Hochberg over all candidate strings of the corpus, on p-values
    rounded up to tenths of a power of ten. Only counts of those reach the driver: some thousand rows.
    """
    token = F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(_CANDIDATE), F.lit(0)))
    scored = docs.where(F.col(text).cast("string").rlike(_HAS_CANDIDATE)).select(token.alias("token")).select(
        _length_class(F.length("token")).alias("length_class"),
        F.least(F.floor(randomness(F.col("token")) * _BINS_PER_POWER), F.lit(_LAST_BIN)).cast("int").alias("bin"),
    )
    counts: dict[int, dict[int, int]] = {}
    for row in scored.groupBy("length_class", "bin").count().collect():
        counts.setdefault(row["length_class"], {})[row["bin"]] = row["count"]
    levels = {}
    for length_class, bins in sorted(counts.items()):
        total, seen = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            seen += bins[b]
            if 10 ** (-b / _BINS_PER_POWER) <= share * seen / total:
                levels[length_class] = b / _BINS_PER_POWER
    return levels


def find_secrets(docs: DataFrame, text: str = "text", known: str = "known_secrets", spans: str = "secrets") -> DataFrame:
    """`docs` with the spans of known kinds, and with these and the random strings beside them.

    Both columns hold arrays of (start, rank, end, kind), sorted; they replace columns of those names. Starts and
    ends count code points, ends excluded. A random string that overlaps a known secret isn't listed again.
    A null text is empty and has no secrets. Repeated rows stay repeated.
    """
    levels = randomness_levels(docs, text)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # A column of its own, so that each text is searched for candidates once.
    read = docs.withColumn("_has_candidate", whole.rlike(_HAS_CANDIDATE))
    known_spans = known_secrets(whole, F.col("_has_candidate"))
    if not levels:
        return read.withColumn(known, known_spans).withColumn(spans, F.col(known)).drop("_has_candidate")
    level = F.create_map(*(F.lit(x) for pair in levels.items() for x in pair))

    def is_random(span: Column) -> Column:
        token = F.substring(whole, span["start"] + 1, span["end"] - span["start"])
        least = F.try_element_at(level, _length_class(span["end"] - span["start"]))
        return F.coalesce(least <= F.floor(randomness(token) * _BINS_PER_POWER) / _BINS_PER_POWER, F.lit(False))

    def is_apart(span: Column) -> Column:
        return ~F.exists(F.col(known), lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    candidates = _places(whole, _CANDIDATE, 0, 20, RANDOM, len(KINDS))
    random = F.when(F.col("_has_candidate"), F.filter(candidates, is_random)).otherwise(F.array().cast(_SPAN))
    found = read.withColumns({known: known_spans, spans: random}).drop("_has_candidate")
    return found.withColumn(spans, F.array_sort(F.concat(F.col(known), F.filter(spans, is_apart))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; overlapping spans become one."""

    def follow(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        kept = F.when(span["start"] >= seen["at"], F.concat(seen["kept"], gap, F.lit(mask))).otherwise(seen["kept"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), kept.alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    rest = F.aggregate(spans, begin, follow, lambda seen: F.concat(seen["kept"], F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
