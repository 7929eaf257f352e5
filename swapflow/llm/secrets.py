"""Secret scanning with an incremental ledger of text blobs.

Every version of a text is addressed by its SHA-256. The ledger remembers which
blob was scanned under which version of which rule, so a run scans only unseen
pairs of blob and rule version and joins the findings back to all documents
that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapflow.llm.common import boxed, full_text, staged
from swapflow.session import fresh_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Raise ``version`` whenever the pattern or the bound changes; blobs are then scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# In the order in which findings with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

FINDING = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Ledger:
    """The blobs scanned so far, as Parquet files under ``path`` on shared storage."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """``blob``, ``rule`` and the findings, one row per scanned pair."""
        return self.spark.read.schema(f"blob string, rule string, findings {FINDING}").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


def new_ledger(spark: SparkSession) -> Ledger:
    """An empty ledger in the shared work folder."""
    ledger = Ledger(spark, fresh_path(spark, "secret-ledger"))
    ledger.append(spark.createDataFrame([], f"blob string, rule string, findings {FINDING}"))
    return ledger


def _parts(text: Column, rule: Rule) -> Column:
    """Lengths in code points of what lies before each match, of the match and of its value."""
    pattern = F.lit(rule.pattern)
    lengths = lambda values: F.transform(values, F.length)
    parts = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("hit"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"))
    return F.when(text.rlike(rule.pattern), parts)


def scan(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks and return the findings of every row of ``docs``.

    Matches of one rule are leftmost and don't overlap; matches of different
    rules may. Offsets count code points and the end is exclusive. A null text
    counts as empty. Rows that repeat an id get the findings of their own text.

    Returns ``doc_id, blob, findings``, one row per input row; findings are
    sorted by start, then in the order of ``rules``, and empty if there are none.
    """
    keys = [r.key for r in rules]
    paths = staged(docs.select("doc_id", F.sha2(full_text().cast("binary"), 256).alias("blob")), "blob-paths")
    blobs = paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    wanted = blobs.select("blob", "holder", F.explode(F.array(*map(F.lit, keys))).alias("rule"))
    unseen = staged(wanted.join(ledger.read().select("blob", "rule"), ["blob", "rule"], "left_anti")
                    .groupBy("blob", "holder").agg(F.collect_set("rule").alias("rules")), "blobs-to-scan")

    texts = docs.select(full_text().alias("text"), F.col("doc_id").alias("id"), F.sha2(full_text().cast("binary"), 256).alias("address"))
    held = (F.col("address") == F.col("blob")) & F.col("id").eqNullSafe(F.col("holder"))
    scanned = texts.join(unseen.hint("shuffle_hash"), held)
    parts = F.array(*[F.struct(F.lit(r.key).alias("rule"), F.lit(k).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                               F.when(F.array_contains("rules", r.key), _parts(F.col("text"), r)).alias("parts"))
                      for k, r in enumerate(rules)])
    hits = (scanned.select("blob", F.explode(F.filter(parts, lambda x: x["parts"].isNotNull())).alias("x"))
            .select("blob", "x.*").dropDuplicates(["blob", "rule"])
            .select("blob", "rule", "rank", "kind", "least", F.posexplode("parts").alias("n", "part")).where("part.hit IS NOT NULL"))
    up_to = Window.partitionBy("blob", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("part.gap") + F.col("part.hit")).over(up_to).cast("int")
    found = (hits.withColumn("end", end).where("part.value >= least")
             .groupBy("blob", "rule").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("part.hit")).alias("start"), "rank", "kind", "end"))).alias("findings")))
    pairs = unseen.select("blob", F.explode("rules").alias("rule"))
    ledger.append(pairs.join(found, ["blob", "rule"], "left")
                  .select("blob", "rule", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")))

    ranks = F.create_map(*[x for k, key in enumerate(keys) for x in (F.lit(key), F.lit(k))])
    current = (ledger.read().where(F.col("rule").isin(keys) & (F.size("findings") > 0))
               .select("blob", F.transform("findings", lambda x: x.withField("rank", ranks[F.col("rule")])).alias("findings"))
               .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings")))
    return (paths.join(staged(current, "blob-findings"), "blob", "left")
            .select("doc_id", "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")))


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding replaced by ``mask``; overlapping findings share one.

    All rows and columns stay; ``n_chars``, where present, follows the new text.
    """
    found = scan(docs, ledger, rules).where(F.size("findings") > 0).select("blob", "findings").distinct()
    rows = docs.select(boxed(docs), F.sha2(full_text().cast("binary"), 256).alias("address"))
    joined = rows.join(staged(found, "findings-to-mask"), F.col("address") == F.col("blob"), "left")
    text = F.col("row.text")
    # Folding the findings keeps the text written so far and the place up to which it is written.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda a, x: F.struct(
        F.when(x["start"] >= a["at"], F.concat(a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]), F.lit(mask))).otherwise(a["out"]).alias("out"),
        F.greatest(a["at"], x["end"]).alias("at"))
    clean = F.aggregate("findings", start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    row = F.col("row").withField("text", F.when(F.col("findings").isNull(), text).otherwise(clean))
    out = joined.select(row.alias("row"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.select(F.col("row").withField("n_chars", F.coalesce(F.length("row.text").cast(kind), F.col("row.n_chars"))).alias("row"))
    return out.select("row.*")
