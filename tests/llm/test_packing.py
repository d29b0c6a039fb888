import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightcase.llm import tokens
from flightcase.llm.bin_packing import best_fit_decreasing, improve_packing
from flightcase.llm.packing import join_sequences, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, table
from tests.support import collect_sorted


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bin_totals(bins, lengths) -> list[int]:
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    return sorted(sum(lengths[item] for item in items) for items in bins)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "_BYTES_PER_CHUNK", 500)
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 300)
    rng = random.Random(0)
    fragments = [
        *"aBΣİé1.' \n\t\v\x1c\x85\xa0\u0301\u2003語\N{ROCKET}",
        "'s",
        "the ",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    actual = tokens.TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [list(ids) for ids in actual] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        pytest.param([[6], [4]], [10], id="move"),
        pytest.param([[6, 3], [4, 4], [3]], [10, 10], id="one-for-one"),
        pytest.param([[5, 2, 2], [5, 3], [3]], [10, 10], id="two-for-one"),
        pytest.param([[6], [6], [6]], [6, 6, 6], id="nothing-fits"),
    ],
)
def test_moves_and_swaps_reduce_bin_count(start, expected):
    lengths, item_ids = sum(start, []), iter(range(9))
    bins = [[next(item_ids) for _ in items] for items in start]
    assert bin_totals(improve_packing(bins, lengths, 10), lengths) == expected


def test_local_search_beats_best_fit_when_three_items_fill_a_bin():
    rng, lengths = random.Random(1), []
    for _ in range(200):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    initial_bins = best_fit_decreasing(lengths, 1000)
    improved_totals = bin_totals(improve_packing(initial_bins, lengths, 1000), lengths)
    assert max(improved_totals) <= 1000
    assert len(improved_totals) - 200 < (len(initial_bins) - 200) / 2


def test_packing_round_trips_documents_with_high_utilization(spark):
    rng, capacity = random.Random(2), 64
    texts = [random_prose(rng, rng.randint(1, 30)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_prose(rng, 20_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), capacity)
        expected += [
            (doc_id, n, pos, ids[pos : pos + capacity]) for n, pos in enumerate(starts)
        ]

    def pack(df):
        return pack_documents(
            df, tokenizer_path(), capacity, end_id=1, pool_bytes=100_000
        )

    pieces_df = pack(table(spark, "documents", rows))
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in collect_sorted(join_sequences(pieces_df))
    }
    actual = []
    end_offsets = defaultdict(int)
    placements = collect_sorted(pieces_df)
    for doc_id, piece, start, length, _, sequence, offset in sorted(
        placements, key=lambda r: r[-2:]
    ):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
        actual.append(
            (
                doc_id,
                piece,
                start,
                sequences[sequence][offset : offset + length].tolist(),
            )
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(end_offsets.values()) == capacity
    assert len(end_offsets) <= 1.01 * math.ceil(sum(end_offsets.values()) / capacity)
    assert (
        collect_sorted(pack(table(spark, "documents", rows[::-1]).repartition(3)))
        == placements
    )
