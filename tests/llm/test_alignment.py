import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from thermocline.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@lru_cache
def tokenizers():
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=B), {alignment.byte_level_letter(x): x for x in range(256)}


@lru_cache
def by_hand(text: str | None) -> tuple[list, str, list[tuple[int, int]]]:
    """Both tokenizers' ids of a whole text, its groups, and every overlapping pair of tokens."""
    a, b, letters = tokenizers()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_ids = b.encode(text) if text else []
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [0, 0, 0], "", []
    a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
    groups, i, j = [], 0, 0
    a_at, b_at = ({end: i for i, end in enumerate(ends)} for ends in (a_ends, b_ends))
    for end in sorted({*a_ends} & {*b_ends}):
        to_i, to_j = a_at[end] + 1, b_at[end] + 1
        groups.append(",".join(map(str, a_ids[i:to_i])) + "|" + ",".join(map(str, b_ids[j:to_j])))
        i, j = to_i, to_j
    links, j = [], 0
    for i, end in enumerate(a_ends):
        while True:
            links.append((a_ids[i], b_ids[j]))
            if b_ends[j] > end:
                break
            j += 1
            if b_ends[j - 1] == end:
                break
    return [len(a_ids), len(b_ids), len(groups)], ";".join(groups), links


def read(found: alignment.Alignment) -> tuple[list, str, Counter]:
    size = tokenizers()[1].vocab_size()
    return [*found[:3]], found.groups, Counter({(int(p // size), int(p % size)): int(n) for p, n in zip(found.pairs, found.times, strict=True)})


TEXTS = st.text(st.sampled_from("ab'st1!éà  　\u0085▁ \n\t\r漢字\x1c\x00") | st.characters(codec="utf-8"), min_size=1, max_size=40)


@given(TEXTS)
@settings(max_examples=250, deadline=None)
def test_parts_align_like_whole_texts(text):
    expected = by_hand(text)
    found = alignment.process_aligner(A, B).align_bytes((" " + text).encode())
    if found.whole:
        assert read(found) == (*expected[:2], Counter(expected[2]))
    else:
        assert expected[0] == [0, 0, 0]


@given(TEXTS, st.lists(st.integers(0, 160), max_size=6), st.randoms())
@settings(max_examples=150, deadline=None)
def test_fragments_compose_in_any_order(text, places, draw):
    aligner, data = alignment.process_aligner(A, B), (" " + text).encode()
    borders = sorted({0, len(data), *(x for x in places if x < len(data))})
    parts = [alignment.fragment(data[i:j], aligner) for i, j in zip(borders, borders[1:])]
    while len(parts) > 1:
        at = draw.randrange(len(parts) - 1)
        parts[at:at + 2] = [alignment.compose(*parts[at:at + 2], aligner)]
    found, whole = alignment.closed(parts[0], aligner), aligner.align_bytes(data)
    assert found.whole == whole.whole and (not whole.whole or read(found) == read(whole))


@pytest.mark.parametrize("range_bytes", [300, alignment.RANGE_BYTES])
def test_documents_align_as_by_hand(documents, no_documents, texts, range_bytes):
    found = alignment.with_link_counts(alignment.aligned(documents, A, B, range_bytes=range_bytes), alignment.vocabulary_size(B)).collect()
    expected = [by_hand(x) for x in texts]
    counts, highest = Counter(pair for *_, links in expected for pair in set(links)), defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert sorted(r.doc_id for r in found) == [*range(len(texts))]
    for r in found:
        numbers, groups, links = expected[r.doc_id]
        assert ([r.n_a, r.n_b, r.n_groups], r.groups) == (numbers, groups)
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == highest[x[0]] for x in links)
    assert alignment.with_link_counts(alignment.aligned(no_documents, A, B), alignment.vocabulary_size(B)).count() == 0


def test_counts_in_several_shares(spark, documents, monkeypatch):
    rows = alignment.aligned(documents.where("doc_id < 20"), A, B)
    whole = alignment.with_link_counts(rows, alignment.vocabulary_size(B)).collect()
    monkeypatch.setattr(alignment, "COUNTS_PER_BROADCAST", 400)
    assert sorted(alignment.with_link_counts(rows, alignment.vocabulary_size(B)).collect()) == sorted(whole)
