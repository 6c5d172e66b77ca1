"""Test incrementally updated token totals against a full recomputation."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from pisolake.llm import jobs
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.token_counts import TOKEN_LEDGER, apply_batch
from pisolake.llm.tokens import TokenizerFile
from pisolake.sources import folders
from pisolake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_document,
    make_dataframe,
    make_documents,
    edge_case_texts,
    prose,
)
from tests.samples import read_rows


def expected_token_counts(rows, *tokenizers):
    counts_by_key = defaultdict(list)
    for tokenizer_file in tokenizers:
        encode = Tokenizer.from_str(tokenizer_file.definition).encode
        for row in rows:
            encoding = encode(row["text"] or "", add_special_tokens=False)
            counts_by_key[row["source"], row["lang"], tokenizer_file.version].append(
                len(encoding)
            )
    return [(*key, len(counts), sum(counts)) for key, counts in counts_by_key.items()]


@pytest.fixture
def apply(spark, tmp_path, tokenizer):
    """Return a function that applies a batch, reopening the lake to simulate a new job run."""

    def run_batch(batch_id, rows, deleted_ids=(), tokenizers=(tokenizer,)):
        lake = Lake(spark, str(tmp_path), str(tmp_path))
        deletes_df = make_dataframe(
            spark, [make_document(doc_id, None) for doc_id in deleted_ids]
        )
        return apply_batch(
            lake, batch_id, tokenizers, make_dataframe(spark, rows), deletes_df
        )

    return run_batch


def test_totals_match_recount_after_upserts_deletes_and_replays(apply, tokenizer):
    rng, docs_by_id, batches = random.Random(1), {}, []
    for batch_index in range(3):
        rows = [
            make_document(
                doc_id,
                prose(rng, 9),
                source=rng.choice(["a", None, f"only {batch_index}"]),
            )
            for doc_id in rng.sample(range(12), 8)
        ]
        batches.append((f"batch {batch_index}", rows, rng.choices(range(15), k=4)))
        docs_by_id |= {row["doc_id"]: row for row in rows}
        docs_by_id = {
            doc_id: row
            for doc_id, row in docs_by_id.items()
            if doc_id not in batches[-1][2]
        }
        for batch in (batches[-1], batches[0]):
            assert_same_rows(
                apply(*batch), expected_token_counts(docs_by_id.values(), tokenizer)
            )


def test_handles_edge_cases_and_empty_batches(apply, tokenizer):
    assert apply("nothing yet", []).collect() == []
    null_id_doc = make_document(None, "counted twice", lang=None, source=None)
    counted = [
        *make_documents(edge_case_texts()),
        null_id_doc,
        null_id_doc,
        make_document(50, "two words", source="b"),
    ]
    duplicates = [counted[4], make_document(50, "one"), make_document(50, "two words")]
    assert_same_rows(
        apply("odd", counted + duplicates, [None]),
        expected_token_counts(counted, tokenizer),
    )


def test_delete_applies_to_all_tokenizers_and_writes_only_affected_rows(
    spark, tmp_path, apply
):
    tokenizer_files = [TokenizerFile(name) for name in jobs.COUNTED_TOKENIZERS]
    rows = [make_document(1, "Stays Here"), make_document(2, "goes", source="b")]
    apply("both", rows, tokenizers=tokenizer_files)
    assert_same_rows(
        apply("delete", [], [2]), expected_token_counts(rows[:1], *tokenizer_files)
    )
    changes_df = spark.read.parquet(
        Lake(spark, str(tmp_path)).locations(TOKEN_LEDGER)[-1]
    )
    assert [row.doc_id for row in changes_df.collect()] == [2, 2]


def test_retry_after_failed_commit_does_not_double_count(apply, tokenizer, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    rows = make_documents(["some words"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_marker", fail_commit)
        apply("first", rows)
    assert_same_rows(apply("first", rows), expected_token_counts(rows, tokenizer))


def test_job_excludes_deleted_documents(spark, tiny_lake, tmp_path):
    files = map(TokenizerFile, jobs.COUNTED_TOKENIZERS)
    deletes_path = str(tmp_path / "deleted")
    spark.range(3).toDF("doc_id").write.parquet(deletes_path)
    rows = [row for row in read_rows(tiny_lake, DOCUMENTS) if row["doc_id"] >= 3]
    assert_same_rows(
        jobs.token_totals(spark, tiny_lake, deleted=deletes_path),
        expected_token_counts(rows, *files),
    )
