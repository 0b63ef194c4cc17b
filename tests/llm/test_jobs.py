"""End-to-end tests for the jobs and the pipeline on corpus directories. All insults and credentials are synthetic."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from comptoir.llm import jobs
from comptoir.llm.__main__ import main
from comptoir.llm.corpus import TABLE_SCHEMAS, read_table
from comptoir.parallel import run_in_parallel
from comptoir.plain_sql import build_statement
from comptoir.storage.scratch import materialize
from tests.llm.support import (
    INSULTS,
    SYLLABLES,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
    insert_words,
)
from tests.llm.test_similarity import reference_simhash
from tests.support import create_arrow_table, assert_same_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    jobs.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    jobs.document_secrets: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    jobs.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    jobs.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    jobs.near_duplicate_documents: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.packed_documents: PIECES_SCHEMA,
    jobs.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    corpus_pipeline.run: PIECES_SCHEMA,
}


def write_corpus(corpus_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    results = run_in_parallel(
        spark, *[lambda job=job: job(spark, corpus_dir) for job in EXPECTED_SCHEMAS]
    )
    assert [df.schema.simpleString() for df in results] == [
        f"struct<{schema}>" for schema in EXPECTED_SCHEMAS.values()
    ]
    assert not any(run_in_parallel(spark, *[df.collect for df in results]))


def test_job_runs_from_the_command_line(spark, data_dir, tmp_path):
    main(
        [
            "document_shards",
            f"--corpus={data_dir('sf0.001')}",
            f"--output={tmp_path / 'shards'}",
        ]
    )
    assert np.bincount(pq.read_table(tmp_path / "shards")["shard"]).tolist() == [5] * 40


def test_digests_and_checksums_match_reference(spark, tmp_path):
    texts = [None, "", f"é token={'ab' * 12} x://a:madeup@b", "many words " * 1100]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    selected_jobs = (
        jobs.bpe_round_trip,
        jobs.document_secrets,
        jobs.document_shards,
        jobs.near_duplicate_documents,
    )
    encoded, secrets, shards, clusters, counts = run_in_parallel(
        spark,
        *[
            lambda job=job: collect_sorted_rows(job(spark, corpus_dir))
            for job in (*selected_jobs, jobs.document_token_counts)
        ],
    )
    tokenizer = load_reference_tokenizer(jobs.TRAINING_VOCABULARY)
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = np.array(tokenizer.encode(text).ids, "<u4")
        assert encoded[doc_id] == (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        assert shards[doc_id][:4] == (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
        )
        assert clusters[doc_id] == (
            doc_id,
            f"{reference_simhash(text, 4):016x}",
            doc_id if text else 0,
        )
    assert secrets[0] == (0, 0, 0, 0, sha256(b""), "")
    assert secrets[2] == (
        2,
        1,
        0,
        1,
        sha256(b"assign:2:32,hex:8:32"),
        "assign:2:32,hex:8:32,url_password:39:45",
    )
    assert [row[-1] for row in counts] == [False, False, False, True]


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # These credentials are synthetic test data.
    text = "token=short 🙂 Api_Key' : 'madeup' secret=AKIA" + "MADEUP00" * 2
    secrets_df = jobs.document_secrets(
        spark, write_corpus(tmp_path, documents=[{"doc_id": 1, "text": text}])
    )
    spans = "assign:14:32,assign:34:61,access:41:61"
    assert collect_sorted_rows(secrets_df) == [
        (1, 2, 1, 0, sha256(spans.encode()), spans)
    ]


@pytest.mark.parametrize("job", [jobs.nearest_vectors, jobs.near_duplicate_embeddings])
def test_vector_jobs_match_reference_sql(spark, data_dir, tmp_path, job):
    rows = pq.read_table(f"{data_dir('sf0.01')}/embeddings.parquet").to_pylist()
    rng = np.random.default_rng(1)
    for vec_id in range(1000, 1200):
        original = rows[vec_id % 40]
        rows.append(
            original
            | {
                "vec_id": vec_id,
                "embedding": original["embedding"] + rng.normal(0, 0.02, 64),
            }
        )
    rows += [
        {"vec_id": 2000, "label": 1},
        {"vec_id": 2050, "embedding": [float("nan")] * 64, "label": 1},
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            collect_sorted_rows(job(spark, corpus_dir)),
            connection.sql(build_statement(job.__name__)).fetchall(),
        )


def test_classifiers_are_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = data_dir("sf0.1")
    languages_df = jobs.document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    languages_df = (
        languages_df.where("held_out and lang_pred != 'und'")
        .select("lang", "lang_pred", "rejected")
        .toPandas()
    )
    assert (
        languages_df.lang == languages_df.lang_pred
    ).mean() >= 0.99 and languages_df.rejected.mean() <= 0.005
    scored_df = (
        jobs.document_toxicity(spark, corpus_dir)
        .where("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    scored_df = scored_df.toPandas()
    assert (
        scored_df.predicted[scored_df.toxic == 1].mean() >= 0.9
        and scored_df.toxic[scored_df.predicted == 1].mean() >= 0.9
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(2)
    languages = rng.choices(list(SYLLABLES), k=300)
    texts = [generate_prose(language, 150, rng) for language in languages]
    toxic_ids = set(range(100, 160))
    for doc_id in toxic_ids:
        texts[doc_id] = insert_words(texts[doc_id], rng.choices(INSULTS, k=3), rng)
    texts[:5] = [None, "", "123 456", texts[3], f"{texts[4]} password=made-up-0"]
    texts[299], languages[299] = texts[3].replace(" ", "  "), languages[3]
    rows = [
        (n, text, lang, None, len(text or ""))
        for n, (text, lang) in enumerate(zip(texts, languages))
    ]
    labels = [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(0, 300, 2)]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, rows[7]], labels=labels)

    docs_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "score",
        "rejected",
        "predicted",
        "document",
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = sorted([*range(300), 7])
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{0, 1, 2}, toxic_ids, {7, 299}, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        output_rows = collect_sorted_rows(docs_df)
        assert (
            docs_df.dtypes == expected_dtypes
            and [row[0] for row in output_rows] == remaining_ids
        )
    texts[4] = texts[4].replace("made-up-0", "[REDACTED]")
    assert all(
        (row[1], row[4], set(row[5:])) == (texts[row[0]], len(row[1]), {"extra"})
        for row in output_rows
    )

    tokenizer = load_reference_tokenizer(jobs.TRAINING_VOCABULARY)
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    ids = {
        doc_id: np.array([*tokenizer.encode(texts[doc_id]).ids, 0], "<u4")
        for doc_id in remaining_ids
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
