"""Find secrets in texts: known forms, and random-looking strings by their entropy.

Known forms are assignments to names like `password`, access keys and long hex
strings. Beyond these, every long run of key characters that holds a digit is a
candidate. A window slides over it, counts of its characters are updated by the one
that enters and the one that leaves, and the string is a secret if the Shannon
entropy of some window exceeds the limit of its character class. Placeholders, words
and the like are taken out before; they say nothing about a key that is joined to them.

Everything is a column expression, so the scan runs inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import read_table

# Kind, what must occur for the full pattern to be tried, pattern, the group that is
# measured and its least length.
KNOWN_FORMS = (
    (
        "assign",
        r"(?i)(?:passw|secret|token|api_?key)",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32}", "(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)
ENTROPY_KIND = "entropy"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Windows that are measured before a long string is looked at further, and values that are
# gathered at once.
PIECE = 500
BLOCK = 256
# Character classes from narrow to wide, with the entropy in bits per character that
# words, numbers and dates do not reach in a window.
CLASSES = (
    ("0123456789abcdef", 3.2),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.5),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.7),
)
# Placeholders, UUIDs and dictionary-like runs of lower-case letters.
ALLOWED = (
    r"(?i)example|placeholder|changeme|x{8,}|0{8,}|12345678"
    r"|(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])|(?-i:[a-z]{12,})"
)
SEPARATORS = "[+/_=-]"
REPLACEMENT = "[secret]"

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _at_least(parts: Column, length: int) -> Column:
    return F.transform(parts, lambda part: F.length(part) >= length)


def _emit(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk over an array with a small state; `step` gives the next state and an array of values to keep.

    Values are gathered in blocks, as adding each to one long array would copy it every time.
    """
    none = F.array().cast(f"array<{kind}>")

    # An array of one gives a value a name here, so that it is worked out once.
    def blocks(whole: Column) -> Column:
        starts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(whole, i, BLOCK))

    def one(state: Column, item: Column) -> Column:
        carried, kept = step(state["carry"], item)
        return F.struct(carried.alias("carry"), F.concat(state["kept"], kept).alias("kept"))

    def block(state: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(state["carry"].alias("carry"), none.alias("kept")), one)
        return F.transform(F.array(done), lambda d: F.struct(d["carry"].alias("carry"), F.array_append(state["kept"], d["kept"]).alias("kept")))[0]

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("kept"))
    return F.flatten(F.aggregate(F.transform(F.array(items), blocks)[0], start, block)["kept"])


def _matches(text: Column, pattern: str, measured: Column, rank: int, kind: str) -> Column:
    """Spans of all matches. `measured` says for each match, in order, whether it counts."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    steps = F.arrays_zip(between.alias("gap"), found.alias("hit"), measured.alias("counts"))

    def step(at: Column, item: Column) -> tuple[Column, Column]:
        begin = at + item["gap"]
        end = begin + F.coalesce(item["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return end, F.when(F.coalesce(item["counts"], F.lit(False)), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return _emit(steps, F.lit(0), step, SPAN)


def _untouched(spans: Column, rank: int) -> Column:
    """Of spans sorted by start, those of this rank that overlap none of another; spans of one rank never overlap."""
    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(rank).alias("rank"), F.lit("").alias("kind"), F.lit(2**31 - 1).alias("end"))
    nothing = F.lit(None).cast(SPAN)

    def step(state: Column, span: Column) -> tuple[Column, Column]:
        # The latest span of this rank waits until the next one shows that nothing began inside it.
        own, waiting = span["rank"] == rank, state["waiting"]
        free = F.when(span["start"] >= state["taken"], span).otherwise(nothing)
        kept = F.when(waiting["end"] <= span["start"], waiting).otherwise(nothing)
        taken = F.when(own, state["taken"]).otherwise(F.greatest(state["taken"], span["end"]))
        out = F.when(own & waiting.isNotNull(), F.array(waiting)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(taken.alias("taken"), F.when(own, free).otherwise(kept).alias("waiting")), out

    return _emit(F.array_append(spans, last), F.struct(F.lit(0).alias("taken"), nothing.alias("waiting")), step, SPAN)


def window_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of the string."""
    characters = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(alphabet)))

    def largest(characters: Column) -> Column:
        size = F.least(F.size(characters), F.lit(window))
        leaving = F.concat(F.array_repeat(F.lit(0), size), characters)
        steps = F.arrays_zip(characters.alias("enters"), F.slice(leaving, F.lit(1), F.size(characters)).alias("leaves"))
        # The size is part of the state, so that it is not worked out for every character.
        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"), size.alias("size")
        )
        return F.aggregate(steps, start, step)["best"]

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, item: Column) -> Column:
        # The sum of n log n over the counts changes only for the characters that enter
        # and leave the window.
        counts, enters, leaves, size = state["counts"], item["enters"], item["leaves"], state["size"]
        more, less = F.get(counts, enters - 1), F.coalesce(F.get(counts, leaves - 1), F.lit(0))
        change = weight(more + 1) - weight(more) + weight(less - 1) - weight(less)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
        seen = state["seen"] + 1
        entropy = F.when(seen >= size, F.log2(size.cast("double")) - total / size).otherwise(0.0)
        moved = F.transform(counts, lambda n, i: n + (i == enters - 1).cast("int") - (i == leaves - 1).cast("int"))
        return F.struct(moved.alias("counts"), total.alias("sum"), seen.alias("seen"), F.greatest(state["best"], entropy).alias("best"), size.alias("size"))

    return F.transform(F.array(characters), largest)[0]


def _any_window_over(string: Column, alphabet: str, limit: float) -> Column:
    """Whether some window has more entropy than the limit; stops at the first piece that holds one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(string) - (WINDOW - 1), F.lit(1)), F.lit(PIECE))
    pieces = F.transform(starts, lambda i: F.substr(string, i, F.lit(PIECE + WINDOW - 1)))
    return F.exists(pieces, lambda piece: window_entropy(piece, alphabet) > limit)


def is_random(string: Column) -> Column:
    """Whether some window exceeds the limit of its character class, once allowed strings are taken out.

    What stands between separators is measured on its own too, as a name before a key
    can have a wider class than the key.
    """

    def over_limit(part: Column) -> Column:
        over = F.lit(False)
        for alphabet, limit in reversed(CLASSES):
            over = F.when(F.translate(part, alphabet, "") == "", _any_window_over(part, alphabet, limit)).otherwise(over)
        return over

    rest = F.regexp_replace(string, ALLOWED, "")
    parts = F.array_distinct(F.concat(F.array(rest), F.split(rest, SEPARATORS)))
    return F.exists(F.filter(parts, lambda part: F.length(part) >= WINDOW), over_limit)


def find_secrets(text: Column) -> Column:
    """Array of spans (start, rank, kind, end) by start; positions count characters, and end is exclusive.

    Null and empty texts have none. Spans of one kind never overlap; an entropy span is
    left out where it touches a known form.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    known = []
    for rank, (kind, hint, pattern, group, least) in enumerate(KNOWN_FORMS):
        long_enough = _at_least(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), least)
        known.append(F.when(text.rlike(hint), _matches(text, pattern, long_enough, rank, kind)).otherwise(none))
    known = F.concat(*known)
    random = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), is_random)
    strings = F.when(text.rlike(CANDIDATE), _matches(text, CANDIDATE, random, len(KNOWN_FORMS), ENTROPY_KIND)).otherwise(none)

    def without_touching(spans: Column) -> Column:
        return F.array_sort(F.concat(F.filter(spans, lambda s: s["rank"] < len(KNOWN_FORMS)), _untouched(spans, len(KNOWN_FORMS))))

    spans = F.array_sort(F.concat(known, strings))
    return F.transform(F.array(spans), lambda found: F.when(F.size(found) > 1, without_touching(found)).otherwise(found))[0]


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or group of overlapping spans, replaced. Spans are sorted by start."""
    starts = F.sequence(F.lit(1), F.size(spans), F.lit(BLOCK))

    def replace(state: Column, block: Column) -> Column:
        # Cutting a long text from its start for every span would read it again and again.
        upto = F.greatest(F.array_max(F.transform(block, lambda s: s["end"])), state["at"])
        section = F.substr(text, state["at"] + 1, upto - state["at"])
        return F.transform(F.array(F.struct(section.alias("text"), upto.alias("upto"))), lambda s: F.struct(
            F.array_append(state["parts"], _redact_section(s["text"], block, state["at"])).alias("parts"), s["upto"].alias("at")
        ))[0]

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    blocks = F.transform(starts, lambda i: F.slice(spans, i, BLOCK))
    return F.when(F.size(spans) > 0, F.aggregate(blocks, start, replace, finish)).otherwise(text)


def _redact_section(section: Column, spans: Column, offset: Column) -> Column:
    """A part of the text that begins at the offset and ends with the last of its spans."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(section, state["at"] - offset + 1, span["start"] - state["at"])
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], gap, F.lit(REPLACEMENT)))
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, F.struct(F.lit("").alias("done"), offset.alias("at")), step)["done"]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_secrets(docs: DataFrame) -> DataFrame:
    """`docs`, which needs text, with the array `secrets` (replaced if it exists) of all found spans."""
    return docs.withColumn("secrets", find_secrets(F.col("text")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the secrets of every document."""
    spans = F.col("secrets")
    known = F.filter(spans, lambda s: s["rank"] < len(KNOWN_FORMS))
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in (*(form[0] for form in KNOWN_FORMS), ENTROPY_KIND)]
    # The scan is one array per row; the barrier keeps it from being copied into every
    # column that reads it.
    scanned = with_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    return scanned.select("doc_id", *counts[:3], F.sha2(_listed(known), 256).alias("base_sha256"), _listed(spans).alias("spans"), counts[3])
