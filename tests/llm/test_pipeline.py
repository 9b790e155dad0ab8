"""End-to-end pipeline tests and per-stage edge cases. The leaked credential is fake."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from cartwright.llm.tokens import ID_TYPE, default_tokenizer_path
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose

CLEAN_TEXTS = [prose(seed, 120) for seed in range(60)]
EXPECTED_TEXTS = [*CLEAN_TEXTS, f"{prose(101, 300)} [REDACTED]"]
BENCHMARK_ITEM = prose(100, 15)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    texts = [
        *CLEAN_TEXTS,
        f"{prose(101, 300)} password=hunter2x",
        prose(102, 120).replace(" ", "$$$ "),
        CLEAN_TEXTS[5],
        CLEAN_TEXTS[6].replace(" ", "\n").replace("k", "K"),
        f"{prose(103, 50)} {BENCHMARK_ITEM} {prose(104, 50)}",
    ]
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text),
            }
            for n, text in enumerate(texts)
        ],
        "labels": [{"doc_id": n, "quality": np.int32(1)} for n in range(50)],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def delivery(spark, data_dir, tmp_path_factory):
    """Run the pipeline and return its result and output directory."""
    output_dir = tmp_path_factory.mktemp("delivery")
    return corpus_pipeline.run(spark, data_dir, str(output_dir)), output_dir


def test_pipeline_filters_deduplicates_decontaminates_redacts_and_packs(delivery):
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        EXPECTED_TEXTS
    )
    checksums = [
        zlib.crc32(np.array([*encoding.ids, 0], ID_TYPE)) for encoding in encodings
    ]
    packed, _ = delivery
    assert rows_of(packed, "doc_id", "ids_crc32") == list(enumerate(checksums))


def test_output_sequences_decode_to_output_documents(delivery):
    packed, output_dir = delivery
    docs, placements, sequences = (
        pq.read_table(output_dir / name).to_pylist()
        for name in ("documents", "placements", "sequences")
    )
    assert sorted((doc["doc_id"], doc["text"]) for doc in docs) == list(
        enumerate(EXPECTED_TEXTS)
    )
    assert sorted(tuple(piece.values()) for piece in placements) == rows_of(packed)

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], ID_TYPE) for row in sequences
    }
    for piece in placements:
        ids = ids_by_sequence[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert zlib.crc32(ids) == piece["ids_crc32"]
        assert tokenizer.decode(ids[:-1].tolist()) == EXPECTED_TEXTS[piece["doc_id"]]


def test_rejects_non_empty_output_directory(spark, data_dir):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, data_dir)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_classifier", [101, 101, 102, 103, 104]),
        ("simhash_near_dedup", [101, 102, 104]),
        ("benchmark_decontamination", [101, 101, 102, 103, 104]),
        ("secret_scan", [None, 101, 101, 102, 103, 104]),
        ("best_fit_packing", [101, 102, 103, *[104] * 49]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, kept_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        (101, "twice"),
        (101, "twice"),
        (102, None),
        (103, ""),
        (104, " a" * 100_000),
    ]
    rows = [(*row, None, None) for row in [*texts, (None, "no id")]]
    docs, empty_docs = (
        make_documents(spark, input_rows, "lang", "source").withColumn(
            "n_chars", lit(None).cast("long")
        )
        for input_rows in (rows, [])
    )

    result = stage(spark, docs, data_dir)
    assert [doc_id for (doc_id,) in rows_of(result, "doc_id")] == kept_ids
    assert result.dtypes == docs.dtypes or name == "best_fit_packing"
    assert stage(spark, empty_docs, data_dir).collect() == []
