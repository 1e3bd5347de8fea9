"""Find secrets in texts, linking the parts of a credential that stand apart.

Some findings stand alone: assignments to a password-like name, access ids and
long hexadecimal runs. Others mean little by themselves: an account name, a
mixed token, an endpoint. Those weak parts are reported only when the parts
that complete a credential lie within the same scope, which an interval join
decides: positions are cut into cells as wide as the scope, each cell keeps
the first and last position of each role, and a weak part looks into its own
cell and the two beside it. So the work follows the number of parts, however
many of them share a scope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored

#: Kinds in the order in which findings at one place are listed: (kind, role, pattern, group that counts, its least length).
STRONG = [
    ("assign", "secret",
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "identifier", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", None, r"[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("account", "identifier",
     r"""(?i:client_?id|account(?:_?id)?|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    ("mixed", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24),
    ("endpoint", "endpoint",
     r"""(?:https?|ftp|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 8),
]
#: Code points within which the parts of one credential lie.
SCOPE = 200

#: Spans gathered before they are added to those of the text.
CHUNK = 256

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
_KINDS = [kind for kind, *_ in STRONG + WEAK]


def _scan(items: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``emit(at, item)`` returns for the items in order, with ``at`` moved on by ``advance(at, item)``.

    Growing an array copies it. So spans are gathered in short chunks, which
    keeps the time in proportion to the number of items.
    """
    def step(done: Column, own: Column) -> Column:
        return F.struct(advance(done["at"], own).alias("at"), F.concat(done["spans"], emit(done["at"], own)).alias("spans"))

    def chunk(done: Column, own: Column) -> Column:
        return F.aggregate(own, F.struct(done["at"].alias("at"), _none().alias("spans")), step, lambda chunk: F.struct(
            chunk["at"].alias("at"), F.concat(done["chunks"], F.array(chunk["spans"])).alias("chunks")))

    def scan(items: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)),
                             lambda first: F.slice(items, first, F.lit(CHUNK)))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("chunks"))
        return F.aggregate(chunks, start, chunk, lambda done: F.flatten(done["chunks"]))

    return F.get(F.transform(F.array(items), scan), F.lit(0))  # the items are computed once, not once a chunk


def _none() -> Column:
    return F.array().cast(_SPANS)


def _spans(text: str, pattern: str, group: int, least: int, kind: int) -> Column:
    """Sorted spans of the pattern's matches whose ``group`` has ``least`` characters, in code points.

    Matches and the text between them alternate, so their lengths add up to positions.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    steps = F.filter(F.arrays_zip(
        F.transform(found, F.length).alias("length"), F.transform(values, F.length).alias("value"),
        F.transform(between, F.length).alias("gap")), lambda own: own["length"].isNotNull())

    def emit(at: Column, own: Column) -> Column:
        start = at + own["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + own["length"]).alias("end"))
        return F.when(own["value"] >= least, F.array(span).cast(_SPANS)).otherwise(_none())

    return F.when(F.col(text).rlike(pattern), _scan(steps, lambda at, own: at + own["gap"] + own["length"], emit)).otherwise(_none())


def _outside(spans: str, others: str) -> Column:
    """The ``spans`` that lie in none of the ``others``, which are of an earlier kind and don't overlap each other."""
    other = _KINDS.index(others)
    return _scan(F.array_sort(F.concat(others, spans)),
                 lambda end, own: F.when(own["kind"] == other, own["end"]).otherwise(end),
                 lambda end, own: F.when((own["kind"] != other) & (own["end"] > end), F.array(own)).otherwise(_none()))


def _listed(spans: Column) -> Column:
    """kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def linked_spans(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per text (``id``) the weak spans whose complementary parts lie within ``scope``.

    ``parts`` has id, start, kind and end. A token needs an identifier or an
    endpoint near it, an account a secret, an endpoint both.
    """
    roles = F.array(*(F.lit(role) for _, role, *_ in STRONG + WEAK))
    parts = parts.withColumn("role", F.get(roles, F.col("kind"))).withColumn("cell", F.floor(F.col("start") / scope))
    cells = (parts.groupBy("id", "cell", "role").agg(F.min("start").alias("low"), F.max("start").alias("high"))
             .withColumn("side", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
             .select("id", (F.col("cell") + F.col("side")).alias("cell"), F.col("role").alias("near"), "side", "low", "high"))
    near = (F.col("side") == 0) | ((F.col("side") == 1) & (F.col("high") >= F.col("start") - scope)) | (
        (F.col("side") == -1) & (F.col("low") <= F.col("start") + scope))
    has = {role: F.max(F.col("near") == role) for role in ("identifier", "secret", "endpoint")}
    joined = (parts.where(F.col("kind") >= len(STRONG)).join(cells, ["id", "cell"]).where(near)
              .groupBy("id", "start", "kind", "end", "role").agg(*(v.alias(k) for k, v in has.items())))
    complete = (F.when(F.col("role") == "secret", F.col("identifier") | F.col("endpoint"))
                .when(F.col("role") == "identifier", F.col("secret")).otherwise(F.col("identifier") & F.col("secret")))
    return joined.where(complete).groupBy("id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, findings per strong kind, digest of the strong spans and all spans of every document.

    A NULL text counts as empty and has no spans. Equal texts are linked once.
    """
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    columns = {kind: _spans("text", pattern, group, least, k)
               for k, (kind, _, pattern, group, least) in enumerate(STRONG + WEAK)}
    found = text.withColumns(columns)
    both = (F.size("mixed") > 0) & (F.size("assign") > 0)
    found = found.withColumn("mixed", F.when(both, _outside("mixed", "assign")).otherwise(F.col("mixed")))
    parts = F.concat("assign", "access", "account", "mixed", "endpoint")
    weak = F.size("account") + F.size("mixed") + F.size("endpoint") > 0
    # Texts with parts that could be linked are known by their digest; the others get an id of their own that matches nothing.
    found = stored(found.select(
        "doc_id", *(kind for kind, *_ in STRONG),
        F.when(weak & (F.size(parts) > 1), parts).alias("parts"),
        F.when(weak & (F.size(parts) > 1), F.md5(F.col("text").cast("binary")))
        .otherwise(F.xxhash64("doc_id").cast("string")).alias("id")), "secrets")
    linked = linked_spans(found.where("parts IS NOT NULL").select("id", F.inline("parts")))
    strong = F.concat(*(kind for kind, *_ in STRONG))
    return found.join(linked, "id", "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in STRONG),
        F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(strong, F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return find_secrets(documents(spark, folder))
