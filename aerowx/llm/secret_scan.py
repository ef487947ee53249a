"""Credentials in texts, by patterns and by entropy.

Known forms are found by pattern. Other long strings of letters and digits are candidates: a
window slides over each, its counts of characters are updated by the one that enters and the
one that leaves, and where their Shannon entropy is as high as random keys have it, the
string is reported, unless it is on the allow-list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.winnowing import let

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
"""Characters in the sliding window, the shortest candidate."""

HEX_DIGITS = "^[0-9A-Fa-f]++$"
LEAST_BITS = {"hex": 3.0, "any": 3.75}
"""Least entropy of a secret's window, for strings of hexadecimal digits and for all others."""

BLOCK = 512
"""Matches whose places are worked out together."""

ALLOWED = (
    r"^[0-9_=+/-]++$"  # numbers, dates and rules
    r"|^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"  # identifiers by the UUID standard
    r"|(?i:example|sample|placeholder|abcdef|012345|xxxx)"  # placeholders
    r"|^[A-Za-z]++(?:[_/-][A-Za-z]++)*+(?:[_/-][0-9]{1,4}+)*+(?:[_/-][A-Za-z]++)*+$"  # names and paths with a number
)
"""Strings that are no secrets. Repeats never give back what they took, so long strings take no deeper calls."""

SPAN = "struct<start: long, rank: int, kind: string, end: long>"


def matches(text: Column, pattern: str, rank: int, kind: str, value_length: int = 0) -> Column:
    """Spans of a pattern's successive matches in code points, with the matched string.

    With `value_length`, matches whose second group is shorter are dropped.
    """
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in ((0, 2) if value_length else (0, 0))]
    # What lies between matches, and the matches, in turn make up the text.
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found[0].alias("hit"), found[1].alias("value"))
    none = F.array().cast(f"array<struct<span: {SPAN}, hit: string, value: string>>")

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["gap"])
        end = begin + F.coalesce(F.length(turn["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        row = F.struct(span.alias("span"), turn["hit"].alias("hit"), turn["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(row)).alias("out"))

    def block_step(state: Column, block: Column) -> Column:
        # Adding to an array copies it, so places are gathered in short arrays first.
        begin = F.struct(state["at"].alias("at"), none.alias("out"))
        return let(
            F.aggregate(block, begin, step),
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out")),
        )

    def placed(turns: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(turns), F.lit(BLOCK)), lambda at: F.slice(turns, at, F.lit(BLOCK)))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<struct<span: {SPAN}, hit: string, value: string>>>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, block_step)["out"])

    rows = F.when(F.size(found[0]) > 0, let(turns, placed)).otherwise(none)
    return F.filter(rows, lambda row: row["hit"].isNotNull() & (F.length(row["value"]) >= value_length))


def peak_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits, of any window of `string`.

    One character enters the window at a time and one leaves it; only their counts change.
    """

    def part(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(window: Column, character: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, character, F.lit("")))

    def step(state: Column, comes: Column) -> Column:
        window = state["window"]
        full = F.length(window) == WINDOW
        goes = F.when(full, F.substring(window, 1, 1)).otherwise("")
        rest = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        less = F.when(full, count(window, goes)).otherwise(0)
        more = count(rest, comes)
        total = state["total"] - part(less) + part(less - 1) + part(more + 1) - part(more)
        return F.struct(
            F.concat(rest, comes).alias("window"),
            total.alias("total"),
            F.when(F.length(rest) == WINDOW - 1, F.least(state["low"], total)).otherwise(state["low"]).alias("low"),
        )

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("low"))
    low = F.aggregate(F.regexp_extract_all(string, F.lit("."), F.lit(0)), start, step)["low"]
    return F.log2(F.lit(float(WINDOW))) - low / WINDOW


def is_random(string: Column) -> Column:
    """Whether a candidate is not on the allow-list and somewhere as random as a key."""
    return ~string.rlike(ALLOWED) & F.when(
        string.rlike(HEX_DIGITS), peak_entropy(F.lower(string)) >= LEAST_BITS["hex"]
    ).otherwise(peak_entropy(string) >= LEAST_BITS["any"])


def joined(spans: Column) -> Column:
    """Spans as `kind:start:end` by start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of `docs`, by patterns (`base`) and with the random strings added (`spans`).

    Both are arrays of kind, start and end in code points. A random string that shares a
    character with a pattern's match is not reported again. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        matches(text, ASSIGNED, 0, "assign", value_length=8),
        matches(text, ACCESS_KEY, 1, "access"),
        matches(text, HEX_KEY, 2, "hex"),
    )
    found = docs.select("doc_id", F.transform(base, lambda m: m["span"]).alias("base"), matches(text, CANDIDATE, 3, "entropy").alias("more"))
    fresh = F.filter(
        "more",
        lambda m: ~F.exists("base", lambda b: (b["start"] < m["span"]["end"]) & (m["span"]["start"] < b["end"])) & is_random(m["hit"]),
    )
    return found.select("doc_id", "base", F.concat("base", F.transform(fresh, lambda m: m["span"])).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each pattern's secrets, a digest of their places, and all spans, for every row."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return scan_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
