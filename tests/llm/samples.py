"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from liftledger.sources.literals import create_literal_df
from tests.support.compare import collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, label int"
SYLLABLES = {
    "north": "ka ti ru sen mol vak hy jä".split(),
    "south": "bo que za ción la dre ño pe".split(),
}


def generate_text(seed, n_words, lang="north"):
    """Generate sentences of random words, two sentences per line."""
    rng, text = random.Random(seed), ""
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = ".\n" if i % 20 == 19 else ". " if i % 10 == 9 else " "
        text += (word.capitalize() if i % 10 == 0 else word) + separator
    return text.strip()


EDGE_CASE_TEXTS = {
    -7: None,
    1: "",
    2: " \t\r\n\v\f",
    3: "one",
    4: "ONE",
    5: "two words\n\n\ntwo words\ntwo words\r\n",
    6: generate_text(1, 90),
    7: generate_text(1, 90),
    8: generate_text(1, 90).replace(" ", "  \t"),
    9: "nul\0byte, no\u00a0break \u00a0 \u3000 x\u2028 y\x85 z\x1c  İ ΟΔΟΣ e\u0301 \u0301 💪🏽 中文 Ж 12³ it's 'LL",
    10: "a<|endoftext|>b  <|endoftext|>\n\n <|startoftext|> <|ENDOFTEXT|>",
    11: "1234 !!! ### <>",
    12: "ha" * 1500,
    13: "é" * 30 + " " * 700,
    2**40: generate_text(2, 30_000),
}
BLANK_DOC_IDS = (-7, 1, 2)


def make_documents_df(
    spark, texts, lang=lambda doc_id: None, source=lambda doc_id: None
):
    rows = [
        (doc_id, text, lang(doc_id), source(doc_id), len(text or ""))
        for doc_id, text in texts.items()
    ]
    return create_literal_df(
        spark, rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
    ).coalesce(3)


def read_sample_column(data_dir, table_name, column):
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def collect_sorted_rows(df, *columns):
    return sorted(collect_tuples(df, *columns))


def run_duckdb_query(statement, texts):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table({"doc_id": list(texts), "text": list(texts.values())})
        )
        return sorted(connection.sql(statement).fetchall())


def assert_one_result_per_row(result_df, expected):
    """Assert that a row-wise operator returns results for both copies of each row and for the null-ID row."""
    rows = collect_tuples(result_df)
    assert sorted(row for row in rows if row[0] is not None) == sorted(
        2 * list(expected)
    )
    assert [row[1:] for row in rows if row[0] is None] == [
        row[1:] for row in expected if row[0] == 6
    ]


def assert_edge_case_scores(scored_df, zero_score_ids):
    rows = collect_tuples(scored_df, "doc_id", "score")
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1 and {
        doc_id for doc_id, _ in rows
    } == {None, *EDGE_CASE_TEXTS}
    assert all(
        score == 0 if doc_id in zero_score_ids else 0 <= score <= 1
        for doc_id, score in rows
    )
