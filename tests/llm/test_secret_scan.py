"""Tests that spans match a brute-force scan and that (blob, rule) pairs already in the ledger are skipped.

All keys, tokens and passwords here are made up for the tests.
"""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from liftledger.limits import BROADCAST_BATCH_ROWS, SMALL_GROUP_ROWS
from liftledger.llm import secret_scan
from liftledger.llm.queries import secret_findings
from liftledger.llm.secret_rules import BASE_RULES, SecretRule
from liftledger.llm.secret_scan import ScanLedger, compact_ledger, scan_secrets
from liftledger.sources.location import Location
from tests.llm.brute_force import find_secret_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_one_result_per_row,
    make_documents_df,
    read_sample_column,
    collect_sorted_rows,
)
from tests.support.compare import collect_tuples
from tests.support.events import recording

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def spans_by_path(result_df, *path_columns):
    rows = collect_tuples(result_df, *path_columns or ["doc_id"], "spans")
    return {
        row[:-1] if path_columns else row[0]: [tuple(span.values()) for span in row[-1]]
        for row in rows
    }


def history(spark, *versions):
    return spark.createDataFrame(versions, "file string, revision int, text string")


@pytest.fixture
def scanned(monkeypatch):
    """Spy on ``find_spans``, recording each call's texts and the flags marking which rules apply to them."""
    original_find_spans = secret_scan.find_spans
    calls = []

    def find_spans_spy(blobs_df, rules):
        calls.append(sorted(collect_tuples(blobs_df, "text", "wanted")))
        return original_find_spans(blobs_df, rules)

    monkeypatch.setattr(secret_scan, "find_spans", find_spans_spy)
    return calls


def test_random_texts_match_brute_force_scan(spark):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "💪",
        "é",
    ]
    fragments += [
        "abc",
        "1234567",
        "AKIA",
        "ABCDEF123456",
        HEX[:31],
        "f",
        "secret = ",
        "token:",
    ]
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(40)))
        for doc_id in range(400)
    }
    # Cover a rejected match that masks another starting inside it, and a long text with many matches.
    texts |= {
        400: "token=token = abcdefghij",
        401: f"💪{HEX} " * 20_000,
        402: "a" * 300_000,
    }
    actual = spans_by_path(
        scan_secrets(make_documents_df(spark, texts), rules=BASE_RULES)
    )
    assert actual == {doc_id: find_secret_spans(text) for doc_id, text in texts.items()}
    assert actual[400] == [] and {
        kind for doc_id in range(400) for kind, _, _ in actual[doc_id]
    } == {"assign", "access", "hex"}


def test_detects_well_known_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "jwt": "eyJMADEUP000.eyJMADEUP111.MADEUP222",
        "url_password": "nobody:made-up",
        "bearer": "Bearer " + "MADEUP" * 4,
        "github": "ghp_" + "MADEUP" * 6,
        "slack": "xoxb-" + "MADEUP" * 2,
    }
    texts = dict(
        enumerate(
            f"é db://{secret}@host, see http://host:80/a@b"
            for secret in secrets.values()
        )
    )
    actual = spans_by_path(scan_secrets(make_documents_df(spark, texts)))
    assert [
        (kind, texts[doc_id][start:end])
        for doc_id in texts
        for kind, start, end in actual[doc_id]
    ] == [*secrets.items()]


def test_only_unseen_blobs_and_rules_are_scanned(spark, output_dir, scanned):
    def scan(versions, rules):
        path_columns = ["file", "revision"]
        return spans_by_path(
            scan_secrets(history(spark, *versions), output_dir, rules, path_columns),
            *path_columns,
        )

    initial_versions = [("a", 1, HEX), ("b", 1, HEX), ("a", 2, "clean")]
    all_versions = [*initial_versions, ("c", 3, HEX), ("a", 3, ACCESS)]
    scan(initial_versions, BASE_RULES)
    actual = scan(all_versions, BASE_RULES)
    assert (
        actual
        == scan(all_versions, BASE_RULES)
        == {
            (file, revision): find_secret_spans(text)
            for file, revision, text in all_versions
        }
    )
    assert scanned == [
        [(HEX, [True] * 3), ("clean", [True] * 3)],
        [(ACCESS, [True] * 3)],
    ]

    updated_rules = (
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=33),
        SecretRule("word", "lean"),
    )
    actual = scan(all_versions, updated_rules)
    assert scanned[2:] == [
        [(text, [False, False, True, True]) for text in (HEX, ACCESS, "clean")]
    ]
    assert (actual["a", 1], actual["a", 2], actual["a", 3]) == (
        [],
        [("word", 1, 5)],
        [("access", 0, 20)],
    )


def test_compacted_ledger_still_prevents_rescans(spark, tmp_path, output_dir, scanned):
    texts = {1: HEX, 2: f"{ACCESS} clean", 3: None}
    uncompacted_dir = f"{tmp_path}/long"
    scan_secrets(
        make_documents_df(spark, texts),
        uncompacted_dir,
        [BASE_RULES[2], SecretRule("retired", "lean")],
    )
    scan_secrets(make_documents_df(spark, texts), uncompacted_dir, BASE_RULES)
    compact_ledger(spark, uncompacted_dir, output_dir, BASE_RULES)

    actual = spans_by_path(
        scan_secrets(make_documents_df(spark, texts), output_dir, BASE_RULES)
    )
    assert (
        actual == {1: [("hex", 0, 32)], 2: [("access", 0, 20)], 3: []}
        and len(scanned) == 2
    )
    compacted_ledger = ScanLedger(Location(spark, output_dir))
    assert (
        len(compacted_ledger.folder.names()),
        compacted_ledger.scanned().count(),
        compacted_ledger.findings().count(),
    ) == (1, 3, 2)
    with pytest.raises(FileExistsError):
        compact_ledger(spark, uncompacted_dir, output_dir)


def test_interrupted_scan_leaves_no_ledger_entry(spark, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    docs_df = make_documents_df(spark, {1: HEX})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        scan_secrets(docs_df, output_dir)
    assert ScanLedger(Location(spark, output_dir)).scanned().isEmpty()
    assert spans_by_path(scan_secrets(docs_df, output_dir)) == {1: [("hex", 0, 32)]}


def test_hot_blob_is_scanned_without_skew_or_python_udfs(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            SMALL_GROUP_ROWS.key: "100",
            BROADCAST_BATCH_ROWS.key: "0",
        }
    )
    docs_df = make_documents_df(
        spark,
        {doc_id: f"text {doc_id}" if doc_id % 3 else HEX for doc_id in range(6000)},
    )
    with recording(spark, tmp_path / "events") as events:
        assert scan_secrets(docs_df).filter("size(spans) = 1").count() == 2000
    assert max(map(max, events.shuffled_rows_by_stage())) < 1000
    assert not any("Python" in plan or "InArrow" in plan for plan in events.plans())


def test_edge_case_rows(unruly_docs, no_docs):
    assert_one_result_per_row(
        scan_secrets(unruly_docs).selectExpr("doc_id", "size(spans)"),
        [(doc_id, 0) for doc_id in EDGE_CASE_TEXTS],
    )
    name_collision_df = unruly_docs.selectExpr(
        "text", "1 AS `a.b`", "2 AS holder", "3 AS blob"
    )
    assert scan_secrets(
        name_collision_df, path=name_collision_df.columns[1:]
    ).columns == ["a.b", "holder", "blob", "spans"]
    assert scan_secrets(no_docs).isEmpty()


def test_sample_corpus_findings_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(
        read_sample_column(sample_dir, "documents", "text").items()
    ):
        spans = find_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(secret_findings(spark, sample_dir)) == expected
