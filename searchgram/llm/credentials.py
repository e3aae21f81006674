"""Search for secrets in texts, including credentials split into several parts.

Strong patterns are reported wherever they match. Parts that prove little by
themselves (a user name, a short password, a long value without a name, a
server address) are reported only next to the parts that complete them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchgram.llm.text import or_empty

# Characters within which the parts of a credential must start.
REACH = 200


class Kind(NamedTuple):
    """A pattern with one group, whose length decides between ``strong`` and ``weak``.

    A match is of the kind ``strong`` if its group has at least ``chars``
    characters; shorter ones are ``weak`` (None: dropped). ``part`` is what
    it contributes to a credential: access, secret or endpoint.
    """

    strong: str | None
    weak: str | None
    chars: int
    part: str
    pattern: str


# Names whose values are no secrets, however long.
ACCOUNT = r"""\b(?i:user(?:name)?|login|client_?id)["']?"""

KINDS = [
    Kind("assign", "short_assign", 12, "secret",
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    Kind("access", "short_access", 18, "access", r"(AKIA[A-Z0-9]+)"),
    Kind("hex", None, 16, "secret", r"([0-9a-f]{16,})"),
    Kind(None, "user", 1 << 30, "access",
         ACCOUNT + r"""\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)"""),
    Kind(None, "endpoint", 1 << 30, "endpoint", r"""\b(?i:https?|ftp|s3|jdbc:\w+|postgres|mysql|redis)://([^\s"'<>]+)"""),
    Kind(None, "named_key", 1 << 30, "secret",
         r"""(?i:(?:secret|private)[_\x20-]?(?:access[_\x20-]?)?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    # Long base64 values by themselves; capitals, small letters and digits tell them from words and paths.
    Kind(None, "bare_key", 1 << 30, "secret",
         r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{40})(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
         r"(?<!" + ACCOUNT + r"""\x20{0,9}[:=]\x20{0,9}["']?)([A-Za-z0-9+/_-]+={0,2})"""),
]
# The order of kinds whose spans start at the same place.
NAMES = ["assign", "access", "hex", "short_assign", "short_access", "user", "endpoint", "named_key", "bare_key"]
STRONG = NAMES[:3]


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """For each match of ``kind``: its number, the characters and bytes from the last match's end, and its own.

    Each search step takes the text from the end of the last match through
    the next one, so the lengths of the steps add up to positions.
    """
    step = r"\G(?s:.*?)(" + kind.pattern + ")"

    def part(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(step), F.lit(group))

    rows = F.transform(F.arrays_zip(part(0).alias("step"), part(1).alias("match"), part(2).alias("value")),
                       lambda m, i: F.struct(
                           F.lit(number).alias("kind"), i.alias("nth"),
                           F.length(m["step"]).alias("step"), F.length(m["match"]).alias("chars"),
                           F.octet_length(m["step"]).alias("step_bytes"),
                           F.octet_length(m["match"]).alias("bytes"), F.length(m["value"]).alias("value")))
    return F.when(text.rlike(kind.pattern), rows).otherwise(F.array().cast(
        "array<struct<kind:int,nth:int,step:int,chars:int,step_bytes:int,bytes:int,value:int>>"))


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     reach: int = REACH) -> DataFrame:
    """One row for each document: its id, ``text_hash`` and ``spans``.

    ``spans`` holds (start, kind, end, first_byte, last_byte), sorted; ends
    are exclusive, start and end count characters. Texts without secrets,
    empty and null ones have no spans. Rows that repeat both id and text
    give one row.

    Weak parts are linked along the text: for each one, a window over the
    parts that start within ``reach`` characters tells which others are
    near. A user name or access key needs a secret there, a short secret an
    access part, an endpoint both. No pairs of parts are built.
    """
    plain = or_empty(F.col(text))
    found = F.concat(*[_matches(plain, i, kind) for i, kind in enumerate(KINDS)])
    key = ["_doc", "_text"]
    parts = (docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(plain).alias("_text"), F.explode_outer(found).alias("m"))
             .select(*key, "m.*").repartition(*key).dropDuplicates([*key, "kind", "nth"]))
    steps = Window.partitionBy(*key, "kind").orderBy("nth")
    placed = (parts.withColumn("end", F.sum("step").over(steps)).withColumn("last_byte", F.sum("step_bytes").over(steps))
              .withColumn("start", F.col("end") - F.col("chars"))
              .withColumn("first_byte", F.col("last_byte") - F.col("bytes")))

    def by_kind(value) -> Column:
        return F.get(F.array(*[F.lit(value(k)) for k in KINDS]), F.col("kind"))

    strong = F.col("value") >= by_kind(lambda k: k.chars)
    placed = (placed.withColumn("part", by_kind(lambda k: k.part))
              .withColumn("name", F.when(strong, by_kind(lambda k: k.strong)).otherwise(by_kind(lambda k: k.weak)))
              .filter(F.col("kind").isNull() | F.col("name").isNotNull()))
    near = Window.partitionBy(*key).orderBy("start").rangeBetween(-reach, reach)

    def has(part: str) -> Column:
        return F.coalesce(F.max(F.col("part") == part).over(near), F.lit(False))

    linked = placed.select("*", has("access").alias("access"), has("secret").alias("secret"))
    complete = (F.when(F.col("part") == "access", F.col("secret")).when(F.col("part") == "secret", F.col("access"))
                .otherwise(F.col("access") & F.col("secret")))
    order = F.array_position(F.array(*[F.lit(n) for n in NAMES]), F.col("name"))
    span = F.when(F.col("name").isin(STRONG) | complete, F.struct(
        "start", order.alias("order"), F.col("name").alias("kind"), "end", "first_byte", "last_byte"))
    return linked.groupBy(*key).agg(F.sort_array(F.collect_list(span)).alias("spans")).select(
        F.col("_doc").alias(doc_id), F.col("_text").alias("text_hash"), "spans")


def mask_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of each secret in ``text``; overlapping ones share a mask.

    All rows and columns stay; a null text stays null.
    """
    found = find_credentials(docs, doc_id, text).filter(F.size("spans") > 0) \
        .select(F.col(doc_id).alias("_doc"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.join(found, docs[doc_id].eqNullSafe(found["_doc"])
                       & (F.xxhash64(or_empty(docs[text])) == found["_hash"]), "left")
    # Where each span begins, counted from the furthest end before it; the text
    # is cut as bytes, which is a direct copy wherever the cut lies.
    ends = F.aggregate("_spans", F.struct(F.lit(0).cast("long").alias("done"), F.array().cast("array<binary>").alias("out")),
                       lambda state, s: F.struct(
                           F.greatest(state["done"], s["last_byte"]).alias("done"),
                           F.when(s["first_byte"] < state["done"], state["out"]).otherwise(F.concat(
                               state["out"], F.array(F.substring(F.col("_bytes"), (state["done"] + 1).cast("int"), (s["first_byte"] - state["done"]).cast("int")),
                                                     F.lit(mask).cast("binary")))).alias("out")))
    tail = F.substring(F.col("_bytes"), (F.col("_cut.done") + 1).cast("int"), F.octet_length("_bytes"))
    whole = F.concat(F.array_join(F.transform("_cut.out", lambda b: b.cast("string")), ""), tail.cast("string"))
    return (joined.withColumn("_bytes", F.when(F.col("_spans").isNotNull(), F.col(text).cast("binary")))
            .withColumn("_cut", F.when(F.col("_spans").isNotNull(), ends))
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(whole))
            .select(*docs.columns))
