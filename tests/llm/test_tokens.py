"""Check token IDs and counts against calling the tokenizer library directly on each full text."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, token_counts, tokenizing
from orderlake.llm.perfect_hash import PerfectHash
from orderlake.llm.token_counts import (
    read_cached_counts,
    count_tokens,
    find_cache_misses,
)
from orderlake.llm.token_files import TokenStore
from orderlake.llm.token_store import read_tokens, write_tokens
from orderlake.llm.tokenizing import Encoder, Vocabulary, encoder_for
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import create_df, read_rows, collect_sorted_tuples


@cache
def library(vocabulary: Vocabulary):
    if vocabulary.is_json:
        tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    return lambda text: processor.encode(text or "")


EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "~",
    "Σ",
    "<|endoftext|>",
]
TEXT_FRAGMENTS = st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    token_ids, offsets = encoder_for(vocabulary).encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
        map(library(vocabulary), texts)
    )


def test_full_word_cache_does_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 70)
    encoder = Encoder(vocabulary)
    for seed in (1, 2, 1, 3, 2):
        assert encoder.encode(pa.array([generate_text(seed)]))[0].tolist() == library(
            vocabulary
        )(generate_text(seed))


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 64 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 2), np.uint64))


def test_edge_case_rows_round_trip_in_order_and_by_key(spark, vocabulary, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id)) for doc_id in range(60, 10, -1)
    ]
    store_dir = tmp_path / "token store"
    store = write_tokens(
        create_documents_df(spark, rows),
        vocabulary,
        str(store_dir),
        2,
        shard_tokens=500,
        keys_per_part=8,
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    token_ids = [[*library(vocabulary)(text), 2] for _, text in sorted_rows]
    keys = [
        (doc_id, sum(doc_id == previous_id for previous_id, _ in sorted_rows[:i]))
        for i, (doc_id, _) in enumerate(sorted_rows)
    ]

    shards = [
        np.fromfile(store_dir / name, "<u2")
        for _, (name, _) in sorted(store.shards.items())
    ]
    assert len(shards) > 8 and np.concatenate(shards).tolist() == sum(token_ids, [])
    (store_dir / "tokens-000000-0000-0.bin").write_bytes(b"as if left by a lost task")
    starts = accumulate(map(len, token_ids), initial=0)
    payloads = [np.array(ids, "<u4") for ids in token_ids]
    expected = [
        (*key, start, len(payload), payload.tobytes())
        for key, start, payload in zip(keys, starts, payloads)
    ]
    assert collect_sorted_tuples(read_tokens(spark, str(store_dir))) == sort_nulls_last(
        expected
    )

    reopened_store = TokenStore.open(str(store_dir))
    assert [reopened_store.get(*key).tolist() for key in keys] == token_ids
    assert not any(
        reopened_store.get(missing_id) is not None
        for missing_id in (0, *range(100, 400))
    )
    lookup_keys_df = create_df(
        spark, [(7, 2), (7, 3), (11, None), (999, 0)], "doc_id long, occurrence long"
    )
    assert collect_sorted_tuples(
        read_tokens(spark, str(store_dir), lookup_keys_df), "doc_id", "occurrence"
    ) == [(7, 2), (11, 0)]
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, []), vocabulary, str(store_dir), 2)


@pytest.mark.parametrize(("hot_id", "distinct_texts"), [(None, 400), (7, 1)])
def test_skewed_doc_id_is_split_across_tasks(
    spark, vocabulary, tmp_path, hot_id, distinct_texts
):
    skewed_rows = [
        (hot_id, generate_text(seed % distinct_texts, 12)) for seed in range(400)
    ]
    other_rows = [(doc_id, generate_text(doc_id, 12)) for doc_id in range(0, 40, 2)]
    documents_df = create_df(
        spark, skewed_rows + other_rows, "doc_id long, text string"
    ).repartition(8)
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        store = write_tokens(documents_df, vocabulary, str(tmp_path), 2)

    shard_sizes = [
        (tmp_path / name).stat().st_size for name, _ in store.shards.values()
    ]
    assert max(shard_sizes) < 0.35 * sum(shard_sizes)
    stored_rows = collect_sorted_tuples(
        read_tokens(spark, store.folder), "start", "doc_id", "occurrence"
    )
    keys = [(hot_id, occurrence) for occurrence in range(400)] + [
        (doc_id, 0) for doc_id, _ in other_rows
    ]
    assert [row[1:] for row in stored_rows] == sorted(
        keys, key=lambda key: (key[0] is not None, key[0] or 0, key[1])
    )
    tokens_by_occurrence = [
        store.get(hot_id, occurrence).tolist() for occurrence in range(400)
    ]
    assert tokens_by_occurrence == [
        [*library(vocabulary)(text), 2]
        for text in sorted(text for _, text in skewed_rows)
    ]


def test_empty_input_produces_empty_store_and_no_counts(spark, vocabulary, tmp_path):
    store = write_tokens(
        create_documents_df(spark, []), vocabulary, str(tmp_path / "store"), 2
    )
    assert (
        store.get(1) is None
        and collect_sorted_tuples(read_tokens(spark, store.folder)) == []
    )
    assert (
        collect_sorted_tuples(
            count_tokens(
                create_documents_df(spark, []), vocabulary, str(tmp_path / "cache")
            )
        )
        == []
    )


def compute_expected_counts(
    vocabulary: Vocabulary, rows: list[tuple], limit: int = 2048
) -> list[tuple]:
    count_rows = [
        (doc_id, len((text or "").encode()), len(library(vocabulary)(text)))
        for doc_id, text in rows
    ]
    return sort_nulls_last((*row, row[2] > limit) for row in count_rows)


def test_caches_only_distinct_misses_per_tokenizer(spark, vocabulary, tmp_path):
    cache_path = str(tmp_path / "cache")
    assert collect_sorted_tuples(
        count_tokens(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary, cache_path)
    ) == compute_expected_counts(vocabulary, EDGE_CASE_ROWS)
    assert read_cached_counts(spark, cache_path, vocabulary).count() == 7

    rows = [
        (1, "\t" + generate_text(102).replace(" ", " \n")),
        (2, "One"),
        (3, "one more"),
        (4, "one more"),
    ]
    other_vocabularies = map(
        Vocabulary.load, ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    for vocab, expected_entries in zip([vocabulary, *other_vocabularies], [8, 3, 3]):
        assert collect_sorted_tuples(
            count_tokens(create_documents_df(spark, rows), vocab, cache_path, limit=1)
        ) == compute_expected_counts(vocab, rows, limit=1)
        assert read_cached_counts(spark, cache_path, vocab).count() == expected_entries


def test_fully_cached_corpus_writes_no_new_cache_files(spark, vocabulary, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 3)) for doc_id in range(30)]
    count_tokens(create_documents_df(spark, rows), vocabulary, str(tmp_path))
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_tuples(
        count_tokens(create_documents_df(spark, rows), vocabulary, str(tmp_path))
    ) == compute_expected_counts(vocabulary, rows)
    assert set(tmp_path.rglob("*.parquet")) == cache_files


@pytest.mark.parametrize(("bound", "picked_while_reading"), [(2, True), (1, False)])
def test_cache_misses_are_broadcast_only_within_limit(
    spark, monkeypatch, capsys, bound, picked_while_reading
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_MISSES", bound)
    contents_df = create_df(
        spark,
        [(text.encode(), text) for text in "aabbcdef"],
        "content_digest binary, text string",
    )
    cached_df = contents_df.filter("text > 'b'").drop("text")
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        misses_df = find_cache_misses(contents_df, contents_df.drop("text"), cached_df)
        misses_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == picked_while_reading
        assert collect_sorted_tuples(misses_df, "text") == [("a",), ("b",)]


def test_duplicate_cache_entries_do_not_duplicate_output_rows(
    spark, vocabulary, tmp_path
):
    documents_df = create_documents_df(spark, [(1, "One")])
    count_tokens(documents_df, vocabulary, str(tmp_path))
    for file in list(Path(tmp_path).rglob("*.parquet")):
        file.with_name("twin.parquet").write_bytes(file.read_bytes())
    assert collect_sorted_tuples(
        count_tokens(documents_df, vocabulary, str(tmp_path))
    ) == [(1, 3, 1, False)]


def test_sample_shards_and_counts_match_reference_tokenizer(
    spark, vocabulary, sample_dir
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    token_ids = [np.array([*library(vocabulary)(text), 2], "<u4") for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, starts, token_ids)
    ]
    assert collect_sorted_tuples(queries.token_shards(spark, sample_dir)) == expected
    assert collect_sorted_tuples(
        queries.token_counts(spark, sample_dir)
    ) == compute_expected_counts(vocabulary, rows)
