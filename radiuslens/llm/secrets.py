"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every path is reduced to the SHA-256 of its text, its *blob*. The ledger is a
table of the (blob, rule version) pairs already scanned and what was found in them. A scan reads
only the blobs for which some rule version is missing, scans each of them once however many paths
or versions hold it, appends to the ledger, and joins the findings back to all paths.

Everything runs as DataFrame functions. Match positions, which Spark's regular-expression
functions do not return, follow from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiuslens.llm.tables import corpus_table
from radiuslens.session import new_work_dir

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<start: long, rank: int, kind: string, end: long, version: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count when their ``group`` has at least ``min_length`` characters.

    A changed pattern needs a new ``version``; blobs are then scanned again for this rule alone.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", group=0, min_length=20),
    # A run of hexadecimal digits matches as a whole, so the length can be part of the pattern.
    SecretRule("hex", r"[0-9a-f]{24,}", group=0, min_length=24),
)


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Per match in text order: characters since the match before, its length, its group's length."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    found = F.transform(
        pieces,
        lambda p, i: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("version"),
            i.alias("i"),
            F.length(p["gap"]).cast("long").alias("gap"),
            F.length(p["match"]).cast("long").alias("length"),
            (F.length(p["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.filter(found, lambda m: m["length"].isNotNull())


def scan_blobs(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan (blob, text, seen): one row per blob with the rules that ``seen`` lacks and their findings."""
    none = F.array().cast("array<struct<rank: int, kind: string, version: int, i: int, gap: long, length: long, counts: boolean>>")
    missing = F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen")
    per_rule = [
        F.when(F.array_contains("missing", r.key) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r, k)).otherwise(none)
        for k, r in enumerate(rules)
    ]
    rows = (
        blobs.withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .select("blob", "missing", F.explode_outer(F.flatten(F.array(*per_rule))).alias("m"))
        .select("blob", "missing", "m.*")
    )
    before = Window.partitionBy("blob", "rank").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "kind", "end", "version")
    return (
        rows.withColumn("end", end)
        .groupBy("blob")
        .agg(F.first("missing").alias("rules"), F.sort_array(F.collect_list(F.when(F.col("counts"), span))).alias("findings"))
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES, text: str = "text") -> DataFrame:
    """Findings of every row of ``versions`` (any columns, one of them the text), kept up to date in a ledger.

    Returns the rows with ``findings``: an array of (start, rank, kind, end, version) in code points, end
    exclusive, ordered by start and then by the rules' order. A NULL text is an empty one. Equal
    texts are scanned once and all get the findings; repeated rows stay repeated. Columns of
    ``versions`` named ``findings`` or ``_blob`` are replaced.
    """
    spark = versions.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    seen = read_ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    unseen = (
        versions.select(F.sha2(body, 256).alias("blob"), body.alias("text"))
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    )
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger_path)

    current = F.array(*[F.lit(r.key) for r in rules])
    findings = (
        read_ledger(spark, ledger_path)
        .where(F.size("findings") > 0)
        .groupBy(F.col("blob").alias("_blob"))
        .agg(F.flatten(F.collect_list("findings")).alias("findings"))
        .withColumn("findings", F.filter("findings", lambda f: F.array_contains(current, F.concat_ws("@", f["kind"], f["version"]))))
        .withColumn("findings", F.array_sort(F.array_distinct("findings")))
    )
    return (
        versions.drop("findings", "_blob")
        .withColumn("_blob", F.sha2(body, 256))
        .join(findings, "_blob", "left")
        .drop("_blob")
        .withColumn("findings", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)))
    )


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(acc: Column, f: Column) -> Column:
        new = f["start"] >= acc["at"]
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (f["start"] - acc["at"]).cast("int"))
        return F.struct(
            F.when(new, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], f["end"]).alias("at"),
        )

    return F.aggregate(findings, start, step, lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as text, and a digest of the spans."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_versions(documents, f"{new_work_dir(spark, 'secret-ledger')}/ledger")
    spans = F.array_join(
        F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
