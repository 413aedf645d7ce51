import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm.pieces import PieceTable
from leadflow.llm.token_counts import count_tokens, lengths
from leadflow.llm.token_store import read_store, serialized, write_store

tokenizer_dir = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not tokenizer_dir, reason="TOKENIZER_DIR is not set")


def key(row):
    return tuple((value is not None, value) for value in row)


def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")


def test_counts_equal_the_library(spark, odd_docs):
    import sentencepiece

    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for docs in (odd_docs, documents(spark)):
        rows = [(r.doc_id, r.text or "") for r in docs.collect()]
        expected = [(i, len(text.encode()), n := len(library.encode(text)), n > 4096) for i, text in rows]
        assert sorted(map(tuple, count_tokens(docs, model).collect()), key=key) == sorted(expected, key=key)
    assert count_tokens(odd_docs.limit(0), model).count() == 0


def test_store_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for n, docs in enumerate((odd_docs, documents(spark).repartition(5))):
        write_store(docs, f"{tmp_path}/{n}", path, pack_bytes=20_000)
        rows = sorted(((r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect()), key=key)
        found = sorted(read_store(spark, f"{tmp_path}/{n}").collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == [i for i, _ in rows]
        assert sorted(key((r.doc_id, r.ids)) for r in found) == sorted(map(key, rows))
        assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
        assert all(r.n_tokens == len(r.ids) for r in found)
        sums = {(r.start, r.ids_crc32) for r in read_store(spark, f"{tmp_path}/{n}", crc_only=True).collect()}
        assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found}
        some = read_store(spark, f"{tmp_path}/{n}", doc_ids=[3, 9]).collect()
        assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in (3, 9))


def test_empty_store(spark, odd_docs, tmp_path):
    write_store(odd_docs.limit(0), f"{tmp_path}/none", f"{tokenizer_dir}/byte_bpe_50k.json")
    assert read_store(spark, f"{tmp_path}/none").count() == 0


def test_pieces_of_any_script_equal_the_library():
    """Made-up texts of many scripts, kinds of white space and control signs."""
    import sentencepiece
    from tokenizers import Tokenizer

    rng = random.Random(5)
    signs = [*"abcXYZ'.,\n\t019éпривет日本語▁　\xa0​́\0\x1c\x85 אבم한🙂", *" " * 14, "<|endoftext|>", "<s>", " don't"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(5000)]
    path, model = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    expected = [np.array([*found.ids, 0], "<u2").tobytes() for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert serialized(texts, path)[0] == expected
    assert lengths(texts, model).tolist() == [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)]


def test_words_next_to_other_signs_equal_the_library():
    """Made-up texts of words, contractions, parts of special tokens and white space, joined in any order."""
    from tokenizers import Tokenizer

    rng = random.Random(7)
    signs = ["we", "They", "'s", "'re", "'", "ll", "12", ",", ".", "...", "(", "<|endoftext", "|>", "<|endoftext|>", "é", "ñ,", "“", "— ", "\u2003x", "\xa0", "ế", "\n", "\n\n", "\t", "\r\n", "_", "\0", *" " * 10]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(20_000)]
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    expected = [np.array([*found.ids, 0], "<u2").tobytes() for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert serialized(texts, path)[0] == expected


def test_a_word_is_encoded_once_whatever_follows_it():
    from leadflow.llm.token_store import _encoder

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    serialized(["so zyxwv zyxwv, zyxwv. zyxwv! zyxwv's zyxwv\nzyxwv; zyxwv"], path)
    assert [piece for piece in _encoder(path)[0] if "zyxwv" in piece] == [" zyxwv", "\nzyxwv"]


def test_piece_table_stays_within_its_bytes():
    table = PieceTable(lambda pieces: map(len, pieces), most=1 << 20)
    for n in range(200):
        texts = [["often", "п" * 5000, *(f"{n} {i}" for i in range(500))]]
        assert [list(found) for found in table.look_up(texts)] == [[len(piece) for piece in texts[0]]]
        assert table.held == table.size(table) < 2 << 20
    assert "often" in table


def test_a_written_store_leaves_little_in_the_processes(spark, tmp_path):
    """They may go on with other work. Every word of the made-up texts is new."""
    path, one_part = f"{tokenizer_dir}/byte_bpe_50k.json", "spark.sql.adaptive.coalescePartitions.parallelismFirst"

    def held(batches):
        from leadflow.llm.token_store import _encoder

        yield from (pa.RecordBatch.from_pydict({"held": [_encoder(path)[0].held]}) for _ in batches)

    docs = spark.range(20_000).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 10), i -> hex(xxhash64(id, i))), ' ') AS text")
    spark.conf.set(one_part, "false")
    try:
        write_store(docs, f"{tmp_path}/store", path)
    finally:
        spark.conf.unset(one_part)
    assert max(row.held for row in spark.range(0, 16, 1, 16).mapInArrow(held, "held long").collect()) < 30 << 20
