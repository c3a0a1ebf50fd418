from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quotemart.storage.scratch import materialize
from tests.llm.corpus import (
    SCHEMA,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def write_labels(data_dir, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.table({"doc_id": list(labels), "quality": list(labels.values())}, schema)
    pq.write_table(table, data_dir / "labels.parquet")


def test_stages_filter_deduplicate_mix_and_pack_documents(spark, tmp_path, token_ids):
    rng = random.Random(18)
    texts, passage = {
        n: generate_text(rng, rng.randint(80, 500)) for n in range(60)
    }, generate_text(rng, 60)
    texts |= {60: texts[0], 61: apply_random_edits(rng, texts[1], 1)}
    texts |= {
        n: f"{generate_text(rng, 99)} {passage} {generate_text(rng, 99)}"
        for n in (62, 63)
    }
    # Synthetic low-quality documents.
    texts |= {n: generate_text(rng, 80).replace(" ", "$$$ ") for n in range(70, 90)}
    write_labels(tmp_path, {n: int(n < 70) for n in texts if n % 2})
    rows = [(n, text, "en", f"source{n % 4}") for n, text in texts.items()]
    docs_df = documents(spark, [*rows, *make_edge_case_rows()])
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_dfs or stage_dfs[-1].dtypes == docs_df.dtypes
        result_df = stage(spark, stage_dfs[-1] if stage_dfs else docs_df, str(tmp_path))
        stage_dfs.append(materialize(result_df, "stage"))
    filtered, deduped, substring_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert {row.doc_id for row in filtered} & set(texts) == set(range(64))
    assert {row.doc_id for row in deduped} & set(texts) == {*range(60), 62, 63}
    cleaned_texts = {row.doc_id: row.text for row in substring_deduped}
    assert all(cleaned_texts[n] == texts[n] for n in (*range(60), 62))
    assert passage[:50] not in cleaned_texts[63] and cleaned_texts[63].startswith(
        texts[63][:300]
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {copy_counts[n] for n in range(60)} >= {0, 1, 2}
    assert sum(row.length for row in packed) == sum(
        len(token_ids(row.text)) for row in mixed
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_input_produces_no_sequences(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
