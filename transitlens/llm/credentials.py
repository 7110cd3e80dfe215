"""Credentials in texts, also where only parts that stand together give them away.

Labelled secrets, access keys and long hexadecimal strings are found by their
form. An account name, an address or an opaque string proves nothing alone; it
is reported when the parts that complete it lie close by in the same block of
text. Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.scans import broadcast_short_lists

# Kind: pattern, the group that holds the value, and the value's least length.
# The first three count on their own; the others need company.
OPAQUE = "A-Za-z0-9+/_-"
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    "account": (r"""(?i:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
                r"""([A-Za-z0-9@._-]+)""", 1, 3),
    "endpoint": (r"""(?:https?|s?ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)"""
                 r"""://[^\s"'<>]+""", 0, 8),
    "opaque": (rf"(?<![{OPAQUE}])(?=[{OPAQUE}]*[a-z])(?=[{OPAQUE}]*[A-Z])(?=[{OPAQUE}]*[0-9])"
               rf"[{OPAQUE}]{{16,}}={{0,2}}", 0, 16),
}
BASE = ["assign", "access", "hex"]
ROLES = {"access": "identifier", "account": "identifier", "assign": "secret", "hex": "secret",
         "opaque": "secret", "endpoint": "endpoint"}
# What must lie close by for a weak part to be reported.
NEEDS = {"account": ["secret"], "opaque": ["identifier"], "endpoint": ["identifier", "secret"]}

# Parts belong together within this many characters of a block without blank lines.
REACH = 200
BLANK_LINE = r"\n[\x20\t\r]*\n"

SPANS = "array<struct<start:int,end:int,kind:int>>"


def _spans(text: Column, found: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Where the matches ``found`` of ``pattern`` lie, if their value is long enough.
    Cutting the text at the pattern leaves the gaps between matches, whose lengths
    give the places."""
    none = F.expr(f"cast(array() as {SPANS})")
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def step(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(match["found"], pattern, group)) >= least
        spans = F.when(long_enough, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    summed = F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("found")),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                         lambda so_far: so_far["spans"])
    return F.when(F.size(found) > 0, summed).otherwise(none)


def _parts(docs: DataFrame) -> DataFrame:
    """``doc_id``, a key of the row, and the spans of each kind in its text."""
    none = F.expr("cast(array() as array<string>)")

    def found(kind: str, condition: Column | None = None) -> Column:
        every = F.regexp_extract_all("text", F.lit(KINDS[kind][0]), F.lit(0))
        return every if condition is None else F.when(condition, every).otherwise(none)

    # Each pattern runs only on texts in which it could matter.
    labelled = F.contains("text", F.lit("=")) | F.contains("text", F.lit(":"))
    identified = F.size("f_access") + F.size("f_account") > 0
    matches = docs.select("doc_id", row_key("doc_id", "text"), F.coalesce("text", F.lit("")).alias("text"))
    matches = matches.select(
        "*", found("assign", labelled).alias("f_assign"), found("access").alias("f_access"),
        found("hex").alias("f_hex"), found("account", labelled).alias("f_account"))
    matches = matches.select(
        "*", found("opaque", identified).alias("f_opaque"),
        found("endpoint", identified & F.contains("text", F.lit("://"))).alias("f_endpoint"))
    weak = F.size("f_account") + F.size("f_endpoint") + F.size("f_opaque") > 0
    blank = F.when(weak, F.regexp_extract_all("text", F.lit(BLANK_LINE), F.lit(0))).otherwise(none)
    spans = [_spans(F.col("text"), F.col(f"f_{kind}"), *what, i).alias(kind)
             for i, (kind, what) in enumerate(KINDS.items())]
    found = matches.withColumn("f_breaks", blank).select(
        "doc_id", "row_key", *spans, _spans(F.col("text"), F.col("f_breaks"), BLANK_LINE, 0, 0, 0).alias("breaks"))
    # One string is one part: what an account or an address holds completes neither.
    return found.withColumn("opaque", _apart("opaque", "account", "endpoint")).withColumn(
        "account", _apart("account", "assign", "hex"))


def _apart(spans: str, *others: str) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda w: ~F.exists(
        F.concat(*others), lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))


def row_key(doc_id: str, text: str) -> Column:
    """96 bits that tell rows apart by id and text; equal rows share them."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.hash(text, doc_id).alias("b")).alias("row_key")


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak spans of each row that have company, by interval join.

    A block is divided into bins as wide as the reach. Each bin keeps, for every
    role, the first start and the last end in it; a weak part then meets at most
    its own bins and their neighbours, however many parts lie there.
    """
    weak = parts.where(F.size("account") + F.size("endpoint") + F.size("opaque") > 0)
    spans = weak.select("row_key", "breaks", F.explode(F.concat(*KINDS)).alias("s")).select(
        "row_key", "s.*", F.size(F.filter("breaks", lambda b: b["start"] < F.col("s.start"))).alias("block")
    ).distinct()
    names = list(KINDS)
    role = F.element_at(F.create_map(*[F.lit(x) for k, r in ROLES.items() for x in (names.index(k), r)]), F.col("kind"))
    ends = spans.withColumn("role", role).select("row_key", "block", "role", F.explode(F.array(
        F.struct(F.floor(F.col("start") / reach).alias("bin"), F.col("start").alias("first"),
                 F.lit(None).cast("int").alias("last")),
        F.struct(F.floor(F.col("end") / reach).alias("bin"), F.lit(None).cast("int").alias("first"),
                 F.col("end").alias("last")))).alias("e"))
    bins = ends.groupBy("row_key", "block", "role", "e.bin").agg(
        F.min("e.first").alias("first"), F.max("e.last").alias("last"))
    needs = F.element_at(F.create_map(*[F.lit(x) for k, n in NEEDS.items() for x in (
        names.index(k), F.array(*map(F.lit, n)))]), F.col("kind"))
    seeking = (
        spans.where(F.col("kind") >= len(BASE)).withColumn("needs", needs)
        .withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / reach) - 1,
                                                F.floor(F.col("end") / reach) + 1))))
    close = (F.when(F.col("bin") > F.floor(F.col("end") / reach), F.col("first") <= F.col("end") + reach)
             .when(F.col("bin") < F.floor(F.col("start") / reach), F.col("last") >= F.col("start") - reach)
             .otherwise(True))
    met = (
        seeking.join(bins, ["row_key", "block", "bin"])
        .where(close & F.array_contains("needs", F.col("role")))
        .groupBy("row_key", "start", "end", "kind", F.size("needs").alias("n"))
        .agg(F.count_distinct("role").alias("met")).where("met = n"))
    return met.groupBy("row_key").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _ordered(spans: Column) -> Column:
    """Spans by start, then by kind as listed."""
    turned = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.transform(turned, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def find_credentials(docs: DataFrame, *, reach: int = REACH) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``base`` and ``spans``.

    Spans have a start, an end (exclusive, in characters) and a kind, the place
    in ``KINDS``. ``base`` holds labelled secrets, access keys and hexadecimal
    strings; ``spans`` also the weak parts with company that no base span covers.
    Null and empty texts have none. Repeated rows get equal results.
    """
    parts = _parts(docs).checkpoint()
    linked = _linked(parts, reach).withColumnRenamed("row_key", "linked_key")
    out = parts.join(linked, F.col("row_key") == F.col("linked_key"), "left")
    base = F.concat(*BASE)
    out = out.withColumn("linked", F.coalesce("linked", F.expr(f"cast(array() as {SPANS})")))
    return out.select("doc_id", "row_key", _ordered(base).alias("base"),
                      _ordered(F.concat(base, _apart("linked", *BASE))).alias("spans"))


def redact_credentials(docs: DataFrame, *, mark: str = "[credential]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``; no row goes, and other
    columns stay whatever their names.

    Overlapping spans are replaced once. ``n_chars``, where there is one, follows
    the new text.
    """
    found = broadcast_short_lists(find_credentials(docs).where(F.size("spans") > 0).select(
        "row_key", "spans").dropDuplicates(["row_key"]), "spans")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text"), "text")
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def cut(so_far: Column, s: Column) -> Column:
        gap = s["start"] + 1 - so_far["at"]
        kept = F.when(gap >= 0, F.concat(so_far["text"], F.substring(F.col("text"), so_far["at"], gap),
                                         F.lit(mark))).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], s["end"] + 1).alias("at"), kept.alias("text"))

    clean = F.aggregate("spans", start, cut, lambda x: F.concat(
        x["text"], F.substring(F.col("text"), x["at"], F.length("text"))))
    out = keyed.join(found, "row_key", "left").withColumn("clean", F.when(F.size("spans") > 0, clean))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return out.select(*[F.coalesce(changed.get(c, F.lit(None)), F.col("doc")[c]).alias(c) for c in docs.columns])


def run_find_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    found = find_credentials(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{BASE[kind]}")

    return found.select("doc_id", *map(number, range(len(BASE))), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
