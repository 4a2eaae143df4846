import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import tokens
from strata.llm.packing import pack_documents, plan_sequences
from strata.llm.token_files import Codebook, code_lengths, read_token_files, read_token_ids, token_file_folder, write_token_files
from strata.llm.tokens import default_tokenizer, encoder

TOKENIZER = Tokenizer.from_file(default_tokenizer())


def plain_ids(text: str) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" '\n\tsdlrev!1<|"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=30), max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    assert [x.tolist() for x in encoder(default_tokenizer()).encode(pa.array(texts, pa.string()))] == [plain_ids(t) for t in texts]


def test_added_tokens_in_a_text_get_their_own_ids():
    texts = ["a <|endoftext|> b", None, "plain text", "<|endoftext|>", "", "<|endoftext|><|endoftext|>x", "<|endoftext", "it's"]
    found = [x.tolist() for x in encoder(default_tokenizer()).encode(pa.array(texts, pa.string()))]
    assert found == [plain_ids(t) for t in texts] and found[0] == [64, 220, 50256, 275]


def test_pieces_that_share_a_slot_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 100)
    small, texts = tokens.Encoder(default_tokenizer()), [f"word{i % 7} été{i} and {i * i}" for i in range(60)]
    for part in (texts[:20], texts[10:40], texts):
        assert [x.tolist() for x in small.encode(pa.array(part))] == [plain_ids(t) for t in part]


def test_most_of_many_different_pieces_are_encoded_once():
    class Counted:
        def __init__(self, model):
            self.model, self.calls = model, 0

        def tokenize(self, piece):
            self.calls += 1
            return self.model.tokenize(piece)

    own = tokens.Encoder(default_tokenizer())
    own.model = model = Counted(own.model)
    texts = pa.array([" ".join(map(str, range(a, a + 10_000))) for a in range(100_000, 800_000, 10_000)])
    first = [x.tobytes() for x in own.encode(texts)]
    once = model.calls
    assert [x.tobytes() for x in own.encode(texts)] == first
    assert model.calls - once < once / 2


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=300), st.data())
def test_codes_are_short_prefix_free_and_decode(counts, data):
    lengths = code_lengths(np.array(counts))
    assert lengths.max() <= 16 and sum(2.0**-n for n in lengths) <= 1
    book = Codebook(np.arange(len(counts)) * 3, lengths)
    docs = [3 * np.array(d, np.int64) for d in data.draw(st.lists(st.lists(st.integers(0, len(counts) - 1), min_size=1, max_size=40), min_size=1, max_size=6))]
    sizes = np.array([len(d) for d in docs])
    bits, begins, _ = book.encode(np.concatenate(docs), sizes)
    assert book.decode(bits, begins[:-1] * 8, sizes).tolist() == np.concatenate(docs).tolist()


def test_token_files_hold_every_id_in_order(spark, odd_docs, no_docs):
    path = token_file_folder(spark)
    write_token_files(odd_docs, path)
    rows = read_token_ids(spark, path).orderBy("start").collect()
    docs = odd_docs.orderBy(F.asc_nulls_first("doc_id")).collect()
    assert [r.ids for r in rows] == [[*plain_ids(d.text), 0] for d in docs]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    path = token_file_folder(spark)
    write_token_files(no_docs, path)
    assert read_token_files(spark, path).count() == 0


def test_pieces_fill_sequences_without_gaps(odd_docs, no_docs):
    rows = pack_documents(odd_docs, with_ids=True, size=64).orderBy("sequence_id", "offset").collect()
    at = {}
    for r in rows:
        assert r.offset == at.get(r.sequence_id, 0) and len(r.ids) == r.length
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64
    long = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == 8)
    assert sum((ids for _, _, ids in long), []) == [*plain_ids("long words " * 20_000), 2]
    assert sum(r.length == 1 for r in rows if r.doc_id in (2, 3)) == 2
    assert pack_documents(no_docs).count() == 0


@given(st.dictionaries(st.integers(1, 100), st.integers(1, 50), min_size=1, max_size=60))
def test_plans_place_every_piece_and_pair_long_ones(counts):
    plan = plan_sequences(counts, 100)
    placed = {}
    for n, lengths in plan:
        assert n > 0 and sum(lengths) <= 100 and sum(3 * x > 100 for x in lengths) <= 2
        for x in lengths:
            placed[x] = placed.get(x, 0) + n
    assert placed == counts
    tokens, longer = sum(x * n for x, n in counts.items()), sum(n for x, n in counts.items() if 2 * x > 100)
    assert sum(n for n, _ in plan) <= 1.5 * max(tokens / 100, longer) + 2
