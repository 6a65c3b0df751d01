import os
import random

import numpy as np
import pytest

from easel.llm.token_files import Segment, WordTokenizer, decode_blocks, encode_blocks, encode_segment, read_tokens, write_tokens

# Texts made up for the tests.
TEXTS = [
    "It's a line, (with) 'marks' and 12.5% more; don't!", "", None, "é café ÉTÉ x́,̸≠ İΣ σΣ.", "a<|endoftext|>b !!<|startoftext|>",
    "tabs\tand\r\nlines here \x1cthere\x00", "word " * 3000, "x" * 5000, "中文字符, русский \U0001f600\U0001f600'll",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_blocks_come_back_whole():
    rng = np.random.default_rng(5)
    cases = [np.zeros(0), np.array([7]), np.array([2**32 - 1, 0] * 100), np.full(128, 2**32 - 1), np.arange(129)]
    cases += [rng.integers(0, 2**b, n) for b, n in ((1, 500), (9, 1000), (16, 128), (31, 300), (32, 257))]
    cases += [np.where(rng.random(5000) < 0.03, rng.integers(0, 2**32, 5000), rng.integers(900, 1000, 5000))]
    for ids in cases:
        ids = ids.astype(np.uint32)
        blocks, body = encode_blocks(ids)
        assert np.array_equal(decode_blocks(blocks, body)[: len(ids)], ids)
        assert (blocks["exceptions"] <= 12).all()
    assert len(encode_blocks(cases[-1].astype(np.uint32))[1]) < 5000 * 1.2


def test_ranges_are_read_through_the_index():
    ids = np.random.default_rng(6).integers(0, 50_000, 3000).astype("<u4")
    data = b"??" + encode_segment([4, None], [ids[:1000].tobytes(), ids[1000:].tobytes()], 2, 90)
    segment = Segment(data, 2)
    assert (segment.shard, segment.before, segment.ids) == (2, 90, 3000)
    for start, end in ((0, 3000), (127, 128), (128, 129), (999, 1700), (2999, 3000), (50, 50)):
        assert np.array_equal(segment.read(start, end), ids[start:end])
    with pytest.raises(ValueError, match="no whole segment"):
        Segment(data[:-1], 2)


def test_pieces_have_the_ids_of_whole_texts(path):
    from tokenizers import Tokenizer

    plain, own, rng = Tokenizer.from_file(path), WordTokenizer(path), random.Random(8)
    letters = "aZ9 '.,-<|>\n\t́é̸=　 ½İΣs\x1f\x00"
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=12)) for _ in range(5000)]:
        assert own.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_vocabularies_that_depend_on_spaces_are_refused():
    with pytest.raises(ValueError, match="depend on the text around"):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("segment_ids", [1, 4000, 1 << 20])
def test_round_trip(spark, scratch, path, segment_ids):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    rows = [(7 * k % 9, t, "extra") for k, t in enumerate(TEXTS)] + [(None, "no key", "extra"), (3, "again", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    write_tokens(docs, f"{scratch}/{segment_ids}", path, end_id=1, segment_ids=segment_ids)
    got = sorted(read_tokens(spark, f"{scratch}/{segment_ids}").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    at, texts = 0, {}
    for key, text, _ in rows:
        texts.setdefault(key, []).append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
        texts[r.doc_id].remove(bytes(r.ids))
    assert not any(texts.values())


def test_empty_table(spark, scratch, path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path, end_id=1)
    assert read_tokens(spark, f"{scratch}/none").count() == 0
