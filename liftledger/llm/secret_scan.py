"""Incremental secret scanning across all file versions, backed by a ledger of previous scans.

Texts are content-addressed by their SHA-256 (``blob``). The ledger records which rule versions each blob has been
scanned with, and the findings. A scan reads one representative row per blob (``holder``), applies only the pending
rules, and joins the findings back to all paths. A new commit therefore only requires scanning its new blobs, and a new
rule only requires running that rule. No Python code runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.limits import BROADCAST_BATCH_ROWS
from liftledger.llm.batches import named, text_or_empty
from liftledger.llm.secret_rules import RULES, SecretRule, find_spans
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import hot_keys_in, skew_join, composite_key_expr
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location
from liftledger.sources.scratch import output_location


@dataclass(frozen=True)
class ScanLedger:
    """A directory with one entry per scan that did new work. It stores digests and offsets, never the secrets.

    Each entry is committed with a single rename, so an interrupted scan leaves no partial entry and concurrent scans
    at worst duplicate some work.
    """

    folder: Location

    def scanned(self) -> DataFrame:
        """Return rows of ``blob`` and the versions of ``rules`` it was scanned with. A blob can have several rows."""
        return self._read("scanned", "blob binary, rules array<string>")

    def findings(self) -> DataFrame:
        return self._read("findings", "blob binary, rule string, start long, end long")

    def add(self, scanned: DataFrame, findings: DataFrame) -> None:
        with (self.folder / f"scan-{uuid4().hex}").staged() as staging_dir:
            findings.write.parquet(f"{staging_dir}/findings")
            scanned.write.parquet(f"{staging_dir}/scanned")

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromDDL(schema_ddl)
        paths = [f"{self.folder}/{entry}/{table}" for entry in self.folder.names()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, [], schema)
        )


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``path`` columns (e.g. file and commit), the ``blob`` of its ``text``, and its ``spans``.

    A span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by start, then by rule
    order. Results do not depend on the ledger's prior contents. Without ``ledger_dir``, an empty temporary ledger
    is used.

    A null text is treated as empty and has no spans. Even a very long text is scanned in full by a single task. The
    output has one row per input row, including rows with a null or duplicate path, and is empty for empty input. A
    path column named ``blob`` or ``spans`` is overwritten.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("give at least one rule, and none twice")
    spark = file_versions.sparkSession
    blob = F.unhex(F.sha2(text_or_empty(), 256))
    path_struct = F.struct(*map(named, path))
    texts = file_versions.select(
        path_struct.alias("path"), blob.alias("blob"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("holder", F.xxhash64("path", "blob"))
    with workspace(spark) as persist_result:
        ledger = ScanLedger(output_location(spark, ledger_dir))
        blob_refs = store(texts.drop("text"))
        _scan_unseen(texts, blob_refs, ledger, rules)
        hot_keys = hot_keys_in(
            blob_refs,
            blob_refs.count(),
            composite_key_expr(["blob"]),
            spread_by="holder",
        )
        joined_df = skew_join(
            blob_refs, _get_spans_by_blob(ledger, rules), "blob", hot=hot_keys
        )
        path_cols = (
            F.col("path")[name].alias(name)
            for name in path
            if name not in ("blob", "spans")
        )
        return persist_result(
            joined_df.select(
                *path_cols, "blob", F.coalesce("spans", F.array()).alias("spans")
            )
        )


def compact_ledger(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str,
    rules: Sequence[SecretRule] = RULES,
) -> None:
    """Compact a ledger's records for ``rules`` into a new single-entry ledger with one row per blob.

    Every scan with new work adds an entry and every new rule adds a row per blob, all of which later scans must read.
    The compacted ledger lets them skip exactly the same work. It drops other rules, outdated rule versions and
    duplicates written by concurrent scans. The source ledger is not modified.
    """
    source = ScanLedger(Location(spark, ledger_dir))
    target = ScanLedger(Location(spark, output_dir))
    if target.folder.names():
        raise FileExistsError(f"{target.folder} is not empty")
    rule_versions = [rule.version for rule in rules]
    scanned_df = _get_scanned_rules(source, rules).filter(F.array_contains("met", True))
    findings = source.findings().filter(F.col("rule").isin(rule_versions)).distinct()
    target.add(
        scanned_df.select("blob", _flagged_rule_versions(rules, "met").alias("rules")),
        findings,
    )


def _get_scanned_rules(ledger: ScanLedger, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each ``blob`` in the ledger with ``met``, an array flagging the rules it has been scanned with."""
    flags = (F.bool_or(F.array_contains("rules", rule.version)) for rule in rules)
    return ledger.scanned().groupBy("blob").agg(F.array(*flags).alias("met"))


def _flagged_rule_versions(rules: Sequence[SecretRule], flags_col: str) -> Column:
    """Return the versions of the rules whose flag is set in ``flags_col``."""
    return F.filter(
        F.lit([rule.version for rule in rules]),
        lambda _, index: F.col(flags_col)[index],
    )


def _scan_unseen(
    texts: DataFrame,
    blob_refs: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[SecretRule],
) -> None:
    """Scan the (blob, rule) pairs missing from the ledger and append the results to it."""
    scanned_df = _get_scanned_rules(ledger, rules)
    pending_flags = F.array(
        *(~F.col("met")[index].eqNullSafe(True) for index in range(len(rules)))
    )
    blobs = (
        blob_refs.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(scanned_df, "blob", "left")
    )
    pending_df = store(
        blobs.select("blob", "holder", pending_flags.alias("wanted")).filter(
            F.array_contains("wanted", True)
        )
    )
    if not (n_pending := pending_df.count()):
        return

    # Join on holder to avoid skew from hot blobs. Broadcast the flags when small enough, to avoid shuffling the text.
    flags_by_holder = pending_df.drop("blob")
    can_broadcast = n_pending * (1 + len(rules) // 8) <= BROADCAST_BATCH_ROWS.value(
        texts.sparkSession
    )
    texts_to_scan = texts.join(
        F.broadcast(flags_by_holder) if can_broadcast else flags_by_holder, "holder"
    )
    ledger.add(
        pending_df.select(
            "blob", _flagged_rule_versions(rules, "wanted").alias("rules")
        ),
        find_spans(texts_to_scan, rules),
    )


def _get_spans_by_blob(ledger: ScanLedger, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's spans for ``rules``. Findings of other rules or versions stay in the ledger but are ignored."""
    rule_position = (
        F.array_position(F.lit([rule.version for rule in rules]), F.col("rule"))
        .cast("int")
        .alias("turn")
    )
    current_findings = (
        ledger.findings()
        .select("blob", "start", rule_position, "end")
        .filter(F.col("turn") > 0)
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "turn", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["turn"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return current_findings.groupBy("blob").agg(spans.alias("spans"))
