import re
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_digest

from plantflow.llm.queries import stored_tokens
from plantflow.llm.token_store import read_range, read_tokens, write_tokens
from plantflow.session import session_settings
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_prose,
    stored_rows,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe

END_TOKEN_ID = 2


def expected_store_rows(rows: list[tuple]) -> list[tuple]:
    """Return the expected token store rows for (doc_id, text) pairs, which must already be in store order."""
    sequences = [reference_token_ids(text) + [END_TOKEN_ID] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(rows, offsets, sequences)
    ]


def text_hash(text: str) -> int:
    return int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory) -> Path:
    """Write a token store with one multi-stripe ORC file containing the even doc IDs below 12,000."""
    folder = tmp_path_factory.mktemp("striped")
    docs = create_dataframe(
        spark,
        "doc_id long, text string",
        ((2 * i, generate_prose(i, 12)) for i in range(6000)),
    )
    write_tokens(docs, str(folder), END_TOKEN_ID, files=1, stripe_bytes=2**16)
    return folder


def test_edge_case_rows_round_trip_with_offsets_in_doc_id_order(spark, tmp_path):
    tied_texts = sorted(["a tie", "a tie", "b tie"], key=text_hash)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        *((7, text) for text in tied_texts),
        (8, generate_prose(1, 200_000)),
    ]
    rows += enumerate(edge_case_texts(500), start=2**40)
    docs = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", rows[::-1]),
        "part",
        "token_ids",
    )
    write_tokens(docs, str(tmp_path), END_TOKEN_ID, files=5)
    assert_same_rows(read_tokens(spark, str(tmp_path)), expected_store_rows(rows))


@pytest.mark.parametrize("text", ["'one text'", "concat('text ', id)"])
def test_skewed_doc_id_is_distributed_across_files(spark, tmp_path, text):
    docs = spark.range(1200, numPartitions=24).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", f"{text} AS text"
    )
    write_tokens(docs, str(tmp_path), END_TOKEN_ID, files=6)
    assert (
        max(pyarrow.orc.ORCFile(file).nrows for file in tmp_path.glob("tokens/*.orc"))
        < 300
    )
    rows = sorted(
        docs.collect(),
        key=lambda row: (row.doc_id is not None, row.doc_id or 0, text_hash(row.text)),
    )
    assert_same_rows(read_tokens(spark, str(tmp_path)), expected_store_rows(rows))


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), END_TOKEN_ID)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_writing_to_existing_store_raises(spark, striped):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, ["new"]), str(striped), END_TOKEN_ID)


def test_orc_files_have_stripes_run_length_encoding_row_indexes_and_bloom_filters(
    spark, striped
):
    (file,) = striped.glob("tokens/*.orc")
    orc_file = pyarrow.orc.ORCFile(file)
    assert orc_file.nstripes > 2 and orc_file.row_index_stride == 1000

    orc = spark._jvm.org.apache.orc.OrcFile
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(spark._jvm.org.apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert re.findall(r"kind: BLOOM_FILTER_UTF8\s+column: (\d+)", footer) == ["1"]
    assert footer.count("kind: ROW_INDEX") == 7 and footer.count("kind: DIRECT_V2") == 6


def test_multi_stripe_file_is_split_across_tasks(spark, striped):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        tasks = (
            read_tokens(spark, str(striped))
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        counts = [row["count"] for row in tasks.collect()]
    assert len(counts) > 2 and sum(counts) == 6000


@pytest.mark.parametrize(
    ("doc_id", "found", "most_rows_read"), [(5000, 1, 1024), (5001, 0, 0)]
)
def test_point_lookup_scans_one_row_group_and_none_for_missing_id(
    spark, striped, doc_id, found, most_rows_read
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup = read_tokens(spark, str(striped)).filter(f"doc_id = {doc_id}")
        assert (
            f"EqualTo(doc_id,{doc_id})" in physical_plan(lookup)
            and len(lookup.collect()) == found
        )
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() <= most_rows_read


def test_range_read_prunes_files_by_doc_id(spark, tmp_path):
    rows = [(i, generate_prose(i, 5)) for i in range(400)]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "50"}):
        write_tokens(
            create_dataframe(spark, "doc_id long, text string", rows),
            str(tmp_path),
            END_TOKEN_ID,
            files=3,
        )
    range_df = read_range(spark, str(tmp_path), 220, 239)
    assert len([file for file in range_df.inputFiles() if "/tokens/" in file]) <= 2
    assert_same_rows(range_df, expected_store_rows(rows)[220:240])
    assert read_range(spark, str(tmp_path), 400, 500).collect() == []


def test_sample_corpus_stored_tokens_match_reference(spark, small_folder):
    rows = expected_store_rows(
        sorted((row["doc_id"], row["text"]) for row in stored_rows(small_folder))
    )
    expected = [
        (*metadata, zlib.crc32(np.array(tokens, "<u4"))) for *metadata, tokens in rows
    ]
    assert_same_rows(stored_tokens(spark, small_folder), expected)
