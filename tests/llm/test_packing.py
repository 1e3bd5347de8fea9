from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablegate.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_every_piece_is_packed_once_and_holds_the_tokenizers_ids(odd, odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for doc_id, text in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                 for k, at in enumerate(range(0, len(ids), 2048))]
    rows = packing.packed_documents(odd, PATH).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_an_empty_corpus_packs_into_nothing(empty):
    assert packing.packed_documents(empty, PATH).collect() == []


def test_texts_that_case_and_accents_make_tricky_keep_their_ids():
    tokenizer, words = Tokenizer.from_file(PATH), packing._WordIds(open(PATH, encoding="utf-8").read())
    for text in ["İstanbul ΑΣ ΑΣ. á ́b H\u0331 x\x1cy\x85z\u3000q", "<|endoftext|>a we'll... don't!!", "Ünï ½ ﬁ 中文 A1b2."]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_plan_uses_each_length_as_often_as_counted_and_wastes_little():
    own = random.Random(5)
    counts = {own.randint(1, 2048): own.randint(1, 50) for _ in range(300)}
    used = defaultdict(int)
    sequences = 0
    for first, times, lengths in packing.plan_sequences(counts):
        assert first == sequences and sum(lengths) <= 2048
        sequences += times
        for length in lengths:
            used[length] += times
    assert used == counts
    assert sequences <= 1.02 * max(sum(k * v for k, v in counts.items()) / 2048, sum(v for k, v in counts.items() if k > 1024))
