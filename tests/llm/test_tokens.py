import random

from tokenizers import Tokenizer

from hygrocast.llm import bpe, packing


def test_ids_and_texts_equal_the_library(docs, texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for by_word in (False, True):
        made = {r.doc_id: r for r in bpe.encoded(docs, vocabulary, by_word=by_word).collect()}
        for i, text in enumerate(texts):
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert made[i].ids == ids
            assert made[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_fit_without_gaps(docs, none, vocabulary):
    rows = packing.pieces(docs, vocabulary, 256).cache()
    packed = packing.pack_pieces(rows, 256, ["doc_id", "piece"], rounds=50).collect()
    assert len(packed) == rows.count()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.02 * sum(ends.values()) / 256 + 2
    assert packing.pack_pieces(packing.pieces(none, vocabulary, 256), 256, ["doc_id", "piece"]).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    histogram = {k: rng.randint(1, 40) for k in rng.sample(range(1, 513), 200)}
    plan = packing.pack(histogram, 512)
    placed = {}
    for count, lengths in plan.groups:
        assert sum(lengths) <= 512
        for k in lengths:
            placed[k] = placed.get(k, 0) + count
    assert placed == histogram
    assert plan.sequences() <= 1.03 * sum(k * n for k, n in histogram.items()) / 512 + 1


def test_characters_of_newer_unicode(spark, vocabulary):
    """Characters that Python does not know split words as the library has it."""
    texts = [f"a{chr(c)}b {chr(c)}c9" for c in (0x0558, 0x208F, 0x1C8A, 0x2FE0, 0x1F8FF, 0x323B0)]
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for by_word in (False, True):
        made = {r.doc_id: r.ids for r in bpe.encoded(docs, vocabulary, by_word=by_word).collect()}
        assert made == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
