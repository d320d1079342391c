"""Encoding, stored segments and packing give the tokenizers library's ids, at their right places."""

import hashlib
import zlib

import numpy as np
import pytest
from samples import documents, odd_texts
from tokenizers import Tokenizer

from cellmix.llm.elias_fano import EliasFano
from cellmix.llm.packing import configurations, pack
from cellmix.llm.token_store import read_segments, write_segments
from cellmix.llm.tokens import encoder, tokenizer_file
from cellmix.llm.word_table import digests, encode

BYTES, MARKED = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_segments_hold_all_ids_in_order(spark, tmp_path):
    texts = odd_texts()
    write_segments(documents(spark, texts), str(tmp_path / "ids"), BYTES, end_id=0)
    got = sorted(map(tuple, read_segments(spark, str(tmp_path / "ids")).collect()))
    want, start = [], 0
    for k, ids in enumerate(library_ids(BYTES, texts)):
        want.append((k, start, len(ids) + 1, checksum([*ids, 0])))
        start += len(ids) + 1
    assert got == want


@pytest.mark.parametrize("path", [BYTES, MARKED])
def test_word_table_gives_the_library_ids(spark, path):
    texts = odd_texts()
    got = {r.doc_id: list(r.ids) for r in encode(documents(spark, texts), path).collect()}
    assert got == dict(enumerate(library_ids(path, texts)))


def test_word_table_keeps_equal_rows_of_several_partitions(spark):
    texts = odd_texts(20)
    once = documents(spark, texts, 1)
    got = sorted((r.doc_id, list(r.ids)) for r in encode(once.union(once).union(once), BYTES).collect())
    assert got == [(k, ids) for k, ids in enumerate(library_ids(BYTES, texts)) for _ in range(3)]


def test_digests_of_ids_and_decoded_texts(spark):
    texts, sha = odd_texts(), lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(map(tuple, digests(encode(documents(spark, texts), BYTES), BYTES).collect()))
    assert got == [(k, len(ids), sha(",".join(map(str, ids))), sha(texts[k] or "")) for k, ids in enumerate(library_ids(BYTES, texts))]


def test_empty_table(spark, tmp_path):
    none = documents(spark, ["x"]).where("false")
    write_segments(none, str(tmp_path / "ids"), BYTES)
    assert read_segments(spark, str(tmp_path / "ids")).collect() == []
    assert encode(none, BYTES).collect() == []
    assert pack(none, MARKED).collect() == []


@pytest.mark.parametrize(("count", "largest"), [(0, 1), (1, 1), (1, 10**9), (7, 3), (3000, 10**7), (3000, 40)])
def test_rising_numbers_round_trip(count, largest):
    numbers = np.sort(np.random.default_rng(count).integers(0, largest, count))
    coded = EliasFano.of(numbers)
    assert coded.values().tolist() == numbers.tolist()
    assert [coded.select(k) for k in range(count)] == numbers.tolist()


@pytest.mark.parametrize("capacity", [16, 4096])
def test_packing_places_every_token_once(spark, capacity):
    texts = odd_texts()
    rows = pack(documents(spark, texts), MARKED, end_id=1, capacity=capacity).collect()
    ids = [[*found, 1] for found in library_ids(MARKED, texts)]
    for row in rows:
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.length, row.ids_crc32) == (row.piece * capacity, len(piece), checksum(piece))
    assert sorted((r.doc_id, r.piece) for r in rows) == [(k, p) for k, found in enumerate(ids) for p in range(-(-len(found) // capacity))]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= capacity


def test_packing_uses_few_sequences():
    counts = {int(k): int(n) for k, n in zip(*np.unique(np.random.default_rng(3).lognormal(6, 1.2, 20000).astype(int) % 4096 + 1, return_counts=True))}
    made = configurations(counts, 4096)
    assert sum(times for times, _ in made) <= 1.01 * sum(k * n for k, n in counts.items()) / 4096 + 1
    assert all(sum(lengths) <= 4096 for _, lengths in made)


def test_packing_prices_exact_lengths():
    # 1365 + 1365 + 1366 fills a sequence exactly; best fit alone never puts them together.
    counts = {1366: 30000, 1365: 9000, 1400: 20000, 2049: 5000}
    made = configurations(counts, 4096)
    assert sum(times for times, _ in made) <= 29800
    assert {k: sum(times * lengths.count(k) for times, lengths in made) for k in counts} == counts


def test_ids_of_characters_that_python_does_not_know():
    words = [form % chr(c) for c in (0xA7CB, 0x1C89, 0x0378, 0x1FAE9, 0xAD) for form in ("%s", "a%sb", " x%s.")]
    assert [encoder(MARKED).ids(word) for word in words] == library_ids(MARKED, words)
