import json
import os
import zlib

import numpy as np
import pytest

from easel.llm.packing import choose_cuts, pack_documents

# Texts made up for the tests.
TEXTS = ["One short line.", "", None, "  two  spaces\n\n and <|endoftext|> as text", "<|endoftext|><|endoftext|>  \n\n<|endoftext|>x.", "Words and words. " * 900, "x" * 5000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(60):
        places = np.unique(rng.integers(1, 40, 14))
        places = places[np.diff(places, prepend=0).cumsum() > 0]
        limit = int(max(np.diff(places, prepend=0).max(), 12))
        costs = rng.integers(0, 6, len(places))
        best = {0: 0}
        for p, c in zip(places.tolist(), costs.tolist(), strict=True):
            best[p] = min(b + limit - (p - a) + c for a, b in best.items() if p - a <= limit)
        cuts = choose_cuts(places, costs, limit)
        lengths = np.diff(cuts, prepend=0)
        assert lengths.max() <= limit and cuts[-1] == places[-1]
        paid = (limit - lengths).sum() + costs[np.isin(places, cuts)].sum()
        assert paid == best[int(places[-1])]


def test_every_id_lies_in_one_piece(spark, path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    assert 50256 in plain.encode(TEXTS[3], add_special_tokens=False).ids
    rows = [(k, t, "extra") for k, t in enumerate(TEXTS)] + [(None, "no key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)
    got = pack_documents(docs, path, limit=256).toPandas()
    for key, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = got[got.doc_id.isna() if key is None else got.doc_id == key].sort_values("start")
        at = 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : at], "<u4").tobytes())
        assert at == len(ids)
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256


def test_empty_table(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_vocabularies_with_other_merge_orders_are_refused(tmp_path, path):
    from easel.llm.packing import ByteTokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    spec["model"]["merges"] = spec["model"]["merges"][::-1]
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not in the order"):
        ByteTokenizer(str(tmp_path / "reversed.json"))
