"""Packing: every token once, gapless sequences within the limits, little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm.packing import Limits, pack_documents
from freightlens.llm.tokens import Encoder, read_ranks

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
ENCODER = Encoder(read_ranks())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"ab' \n\t.1é 　\x00\x1cZs世", "<|endoftext|>"]), max_size=30).map("".join))
def test_ids_are_the_tokenizers(text):
    assert np.frombuffer(ENCODER.ids(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_special_tokens_keep_their_id():
    assert np.frombuffer(ENCODER.ids("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]


def test_very_long_white_space():
    for space in (" " * 5_000_000, "\n" * 1_000_000, "\r\n \t\u3000" * 200_000, "\x1f " * 200_000):
        for text in (space, f"one{space}two <|endoftext|>{space}<|endoftext|>\n"):
            assert np.array_equal(np.frombuffer(ENCODER.ids(text), "<u4"), TOKENIZER.encode(text, add_special_tokens=False).ids)


def check(docs, pieces, limits):
    want = {i: [*TOKENIZER.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in docs}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    loss = {i: r == "assistant" for i, _, r in docs}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.ids_crc32 == zlib.crc32(bytes(p.ids)) and p.doc_tokens == len(want[p.doc_id])
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, p.length, loss[p.doc_id]))
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in by_doc.items()} == want
    for parts in by_sequence.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(parts) <= limits.segments
        assert sum(n for _, n, bears in parts if bears) <= limits.loss_tokens
    return [sum(n for _, n, _ in parts) for parts in by_sequence.values()]


def made_up(n, seed=2):
    rng = random.Random(seed)
    words = ["the", "Quick", "straße", "x1", "—", "\n"]
    return [(i, " ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.7)) % 4000)), rng.choice(["user", "assistant"])) for i in range(n)]


def test_documents_fill_sequences_without_padding(spark):
    docs = [*made_up(900), (9001, None, "user"), (9002, "", "user"), (9003, "word " * 30000, "user"), (9004, " " * 1_000_000, "user")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, start string").repartition(3)
    lengths = check([(i, t, "assistant") for i, t, _ in docs], pack_documents(frame).collect(), Limits())
    assert all(n == 2048 or n & (n - 1) == 0 for n in lengths)


def test_all_limits_hold_for_instruction_data(spark):
    docs, limits = made_up(1500, 3), Limits(tokens=512, segments=6, loss_tokens=300)
    frame = spark.createDataFrame(docs, "doc_id long, text string, role string").coalesce(1)
    check(docs, pack_documents(frame, limits=limits, bears_loss=F.col("role") == "assistant").collect(), limits)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
