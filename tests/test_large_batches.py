"""Tests that batches too large to broadcast still filter at scan time and streaming reads stay bounded over time."""

import random

from pyspark.sql import functions as F

from liftledger import limits
from liftledger.model.tables import COACHES, RECORDS
from liftledger.operators.bloom import build_bloom_filter
from liftledger.sources.database import Database
from liftledger.sources.location import Location
from liftledger.sources.narrowing import KeyFilter
from liftledger.streaming.journal import JournalEntry, Journal, JournalTable
from liftledger.streaming.training import SuggestionRaiser
from tests.support.compare import collect_tuples
from tests.support.datasets import write_inbox_file, write_tables
from tests.support.events import recording


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    key_hash = F.xxhash64("id")
    bloom = build_bloom_filter(
        df.filter("id % 10 = 0"), key_hash, 40_000, max_bytes=10**6
    )
    passed_counts = dict(
        bloom.passing(df, key_hash).groupBy(F.col("id") % 10 == 0).count().collect()
    )
    assert passed_counts[True] == 40_000 and passed_counts[False] < 360_000 / 500
    assert build_bloom_filter(df, key_hash, 400_000, max_bytes=10**5) is None


def test_key_filter_prunes_rows_before_shuffle_for_scattered_keys(
    spark, sample_dir, tmp_path, configure
):
    configure(
        {limits.FILTERED_TABLE_BYTES.key: "0", limits.BROADCAST_BATCH_ROWS.key: "10"}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    db = Database.open(spark, sample_dir)
    keys_df = db.records.filter("hash(id_sesion, id_rutina_ejercicio) % 50 = 0").select(
        *RECORDS.unique
    )
    filtered_df = KeyFilter(db, keys_df).stored_rows(RECORDS, RECORDS.unique)
    with recording(spark, tmp_path / "events") as events:
        n_matching = filtered_df.join(
            keys_df, list(RECORDS.unique), "left_semi"
        ).count()
    assert n_matching == keys_df.count() > 500
    assert events.shuffled_rows() - n_matching < 1.2 * n_matching


def test_bloom_filter_normalizes_string_keys(spark, tmp_path, configure):
    configure(
        {limits.FILTERED_TABLE_BYTES.key: "0", limits.BROADCAST_BATCH_ROWS.key: "0"}
    )
    db = Database.open(
        spark, write_tables(tmp_path, coach=[{"email": "Ab  "}, {"email": "other"}])
    )
    keys_df = spark.sql("SELECT explode(array('aB', null)) AS email")
    assert collect_tuples(
        KeyFilter(db, keys_df).stored_rows(COACHES, ["email"]), "email"
    ) == [("Ab  ",)]


def test_journal_compaction_preserves_read_results(spark, output_dir, configure):
    configure({limits.PARTS_PER_MERGE.key: "3", limits.BATCHES_PER_SNAPSHOT.key: "2"})
    append_table = JournalTable("log", "key long, value long")
    keyed_table = JournalTable("latest", "key long, value long", key="key")
    for batch_id in range(6):
        batch_df = spark.sql(f"SELECT {batch_id % 2}L AS key, {batch_id}L AS value")
        Journal(Location(spark, output_dir)).commit(
            batch_id,
            JournalEntry(
                dict.fromkeys(
                    [append_table, keyed_table][: 1 + (batch_id != 4)], batch_df
                )
            ),
        )
    journal = Journal(Location(spark, output_dir))
    assert {name: len(parts) for name, parts in journal.last.parts.items()} == {
        "log": 2,
        "latest": 1,
    }
    assert sorted(collect_tuples(journal.read(append_table, since=3), "value")) == [
        (3,),
        (4,),
        (5,),
    ]
    assert sorted(collect_tuples(journal.read(keyed_table))) == [(0, 2), (1, 5)]


def test_suggestion_generator_scans_stay_bounded_across_batches_of_scattered_keys(
    spark, tmp_path, inbox, configure
):
    configure({limits.SALTED_TABLE_BYTES.key: "0", "spark.sql.shuffle.partitions": "2"})
    rng = random.Random(0)
    id_columns = ["id_nivel_alumno", "id_alumno", "id_rutina", "id_rutina_ejercicio"]
    parent_rows = [
        dict.fromkeys(id_columns, key) | {"peso_sugerido": 50} for key in range(1000)
    ]
    records = [
        {"id_registro": key, "id_rutina_ejercicio": key % 3 and rng.randrange(1000)}
        for key in range(900)
    ]
    tables = dict.fromkeys(
        ["nivel_alumno", "alumno", "rutina", "rutina_ejercicio"], parent_rows
    )
    job = SuggestionRaiser(
        spark, write_tables(tmp_path / "tables", **tables, registro_ejercicio=records)
    )
    for batch_id in range(30):
        write_inbox_file(inbox, RECORDS, records[30 * batch_id :][:30])
    with recording(spark, tmp_path / "events") as events:
        result_df = job.catch_up(job.watch(str(inbox), files_per_batch=1))

    assert sorted(collect_tuples(result_df, id_columns[-1])) == sorted(
        {(record[id_columns[-1]],) for record in records}
    )
    # Exclude every seventh micro-batch, which also compacts the small journal parts.
    scanned_counts = [
        n_rows
        for batch_id, n_rows in enumerate(events.scanned_rows_by_micro_batch())
        if batch_id % 7
    ]
    assert max(scanned_counts[-10:]) <= max(scanned_counts[:5])
    assert len(job.journal.last.parts["sugerencia_progresion_added"]) < 8
