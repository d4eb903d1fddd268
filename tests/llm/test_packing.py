import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from thermocline.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.integers(1, 60), st.lists(st.integers(0, 10**6), max_size=120))
@settings(max_examples=60, deadline=None)
def test_plan_places_every_piece_once_without_gaps(capacity, lengths):
    counts = np.bincount([x % capacity + 1 for x in lengths], minlength=capacity + 1)
    plan, sequences = packing.plan_packing(counts), {}
    for length in np.flatnonzero(counts):
        own = plan[plan[:, 0] == length]
        for number in range(counts[length]):
            _, first, per, sequence, offset = own[np.searchsorted(own[:, 1], number, "right") - 1]
            turn, place = divmod(number - first, per)
            sequences.setdefault(sequence + turn, []).append((offset + place * length, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity


def test_exact_complements_fill_sequences():
    counts = np.zeros(101, int)
    counts[[60, 40, 70, 20, 10, 55, 25, 15, 5]] = 7
    assert packing.plan_packing(counts)[:, 3].max() < 7 * 300 // 100 + 1


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_are_those_of_the_tokenizer(documents, texts, capacity):
    encode = Tokenizer.from_file(TOKENIZER).encode
    expected = {}
    for i, text in enumerate(texts):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at:at + capacity], "<u4")
            expected[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    rows = packing.pack_documents(documents, TOKENIZER, capacity).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= -(-sum(r.length for r in rows) // capacity) * 1.05 + 1


@given(st.text(max_size=80))
@settings(max_examples=150, deadline=None)
def test_remembered_words_give_the_ids_of_whole_texts(text):
    import pyarrow as pa

    encoder = packing.word_encoder(TOKENIZER)
    ids, borders = encoder.encode(pa.array([text, text + " " + text]))
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids[:borders[1]].tolist() == whole


def test_no_documents(no_documents):
    assert packing.pack_documents(no_documents, TOKENIZER).count() == 0
